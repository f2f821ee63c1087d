"""Incrementally load rows into a refreshed warehouse while enforcing its constraints.

Deliveries and repair batches share one code path. Their rows are built as in a refresh, unioned with pending
orphans from quarantine, and validated parent tables first. Every table's outcome is journalled before any
table is written, so rerunning an interrupted call resumes it, and rerunning a completed call is a no-op.
"""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when

from starhouse.concurrency import map_concurrently
from starhouse.incremental.journal import Journal
from starhouse.model.feeds import FEEDS, POSITION, Feed, FieldKind
from starhouse.model.tables import (
    AMOUNT_COLUMNS,
    DIM_CAMPAIGNS,
    DIM_DATES,
    DIM_ITEMS,
    DIM_STORES,
    LOAD_LAYERS,
    MONEY,
    MONEY_TOTAL,
    TABLES,
    Table,
)
from starhouse.operators.frames import union_all
from starhouse.operators.keys import find_new_rows, last_per_key
from starhouse.operators.running import number_rows
from starhouse.plans.builds import DEFAULT_ROW_POSITION, FeedStar, item_names
from starhouse.plans.refresh import DELIVERY, without_unfit_rows
from starhouse.quality.constraints import (
    BROKEN_KEY,
    mark_orphans,
    orphaned_rows,
    sound_rows,
)
from starhouse.quality.findings import (
    find_all_violations,
    has_invalid_value,
    is_rejected,
)
from starhouse.sources.feeds import FeedReader
from starhouse.sources.scratch import Store, materialize, temporary_tables
from starhouse.sources.warehouse import Warehouse, load_time, stamp

log = logging.getLogger(__name__)

# The primary target table of each feed.
TABLE_OF_FEED = {
    table.feed: table
    for table in TABLES
    if table not in (DIM_DATES, DIM_STORES, DIM_ITEMS)
}

# Candidate rows per table, with ``broken_key`` and a ``was_waiting`` flag for previously quarantined orphans.
OutcomesByTable = dict[Table, DataFrame]


def apply_delivery(
    warehouse: Warehouse,
    run_name: str,
    read_feed: FeedReader,
    loaded_at: datetime | None = None,
) -> OutcomesByTable:
    """Load a delivery as if it had been appended to the feeds of a full refresh, leaving published rows unchanged.

    Duplicate ids keep the earlier row, even if it is an orphan, and surrogate keys continue from the current maximum.
    An orphan is loaded once all its parents are published. Invalid rows go to ``quarantine/deliveries/<run_name>``.
    """
    outcomes = _plan_outcomes(
        warehouse, run_name, "delivery", read_feed, waits=lit(True)
    )
    map_concurrently(
        warehouse.spark,
        FEEDS,
        lambda feed: warehouse.quarantine(
            f"deliveries/{run_name}/{feed.name}",
            find_all_violations(read_feed(feed), feed),
        ),
    )
    _publish(warehouse, run_name, outcomes, loaded_at)
    return outcomes


def delivery_report(warehouse: Warehouse, outcomes: OutcomesByTable) -> DataFrame:
    """Report each table's row counts before and after the latest delivery, maximum surrogate key and total amount."""

    def summarize_table(table: Table) -> DataFrame:
        key_expr = table.key if table.is_numbered else "NULL"
        amount_expr = AMOUNT_COLUMNS.get(table, "NULL")
        df = warehouse.table(table).selectExpr(
            "'stored' AS kind", f"{key_expr} AS id", f"{amount_expr} AS amount"
        )
        if table in outcomes:
            kind_expr = (
                f"nvl2({BROKEN_KEY}, 'orphaned', IF(was_waiting, 'released', 'added'))"
            )
            df = union_all([df, outcomes[table].selectExpr(f"{kind_expr} AS kind")])
        return df.selectExpr(
            f"'{table.name}' AS table_name",
            "count_if(kind = 'stored') - count_if(kind IN ('released', 'added')) AS rows_before",
            *(
                f"count_if(kind = '{kind}') AS rows_{kind}"
                for kind in ("released", "added", "stored", "orphaned")
            ),
            "bigint(max(id)) AS highest_id",
            f"CAST(sum(amount) AS {MONEY_TOTAL}) AS money_sum",
        )

    return union_all(map(summarize_table, TABLES))


def apply_repairs(
    warehouse: Warehouse,
    run_name: str,
    repairs_df: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Reprocess every row quarantined by the last refresh, substituting its latest repair if it has one.

    Args:
        repairs_df: Complete, corrected feed rows. In addition to its own ``feed_pos``, each references the row
            it replaces in a column such as ``order_source_pos`` for ``order_feed``.

    Returns:
        For each reprocessed row: its ``feed`` and ``feed_pos``, whether it was ``repaired``, its ``outcome`` (``unfit``,
        ``rejected``, ``repeated``, ``orphaned`` or ``loaded``), and the ``amount`` of a loaded order or line.
    """

    def prepare_retry_rows(feed: Feed) -> DataFrame:
        journal = Journal(warehouse, TABLE_OF_FEED[feed], run_name)
        return journal.record(
            "retried", lambda: _repair_quarantined_rows(warehouse, feed, repairs_df)
        )

    def quarantine_invalid_rows(table: Table) -> None:
        if TABLE_OF_FEED[table.feed] == table:
            warehouse.quarantine(
                table.feed.name,
                find_all_violations(retry_dfs[table.feed].drop("repaired"), table.feed),
            )

    def build_feed_report(feed: Feed) -> DataFrame:
        table = TABLE_OF_FEED[feed]
        load_results_df = (
            outcomes[table]
            .filter("NOT was_waiting")
            .selectExpr(
                POSITION,
                f"nvl2({BROKEN_KEY}, 'orphaned', 'loaded') AS built",
                f"CAST(nvl2({BROKEN_KEY}, NULL, {AMOUNT_COLUMNS.get(table, 'NULL')}) AS {MONEY}) AS amount",
            )
        )
        validation_failure = when(has_invalid_value(feed), "unfit").when(
            is_rejected(feed), "rejected"
        )
        outcome = coalesce(validation_failure, "built", lit("repeated")).alias(
            "outcome"
        )
        joined_df = retry_dfs[feed].join(load_results_df, POSITION, "left")
        return joined_df.select(
            lit(feed.name).alias("feed"), POSITION, "repaired", outcome, "amount"
        )

    retry_dfs = map_concurrently(warehouse.spark, FEEDS, prepare_retry_rows)
    outcomes = _plan_outcomes(
        warehouse,
        run_name,
        "repairs",
        retry_dfs.__getitem__,
        waits=col(DELIVERY).isNotNull(),
    )
    _publish(warehouse, run_name, outcomes, loaded_at, quarantine_invalid_rows)
    return union_all(map(build_feed_report, FEEDS))


def _repair_quarantined_rows(
    warehouse: Warehouse, feed: Feed, repairs_df: DataFrame
) -> DataFrame:
    """Return the feed's quarantined rows as raw strings, with repairs applied."""
    table = TABLE_OF_FEED[feed]
    quarantined_df = (
        warehouse.quarantined(feed.name).select(POSITION, *feed.columns).distinct()
    )
    if table.foreign_keys:
        orphans_df = warehouse.quarantined(table.name).filter(f"{DELIVERY} IS NULL")
        quarantined_df = quarantined_df.unionByName(
            _to_raw_feed_rows(warehouse, orphans_df, feed)
        )
    source_pos = f"{feed.name.removesuffix('_feed')}_source_pos"
    latest_df = materialize(
        last_per_key(repairs_df.dropna(subset=source_pos), [source_pos]).select(
            source_pos, *feed.columns
        )
    )
    latest_df = latest_df.toDF(*quarantined_df.columns)
    quarantined_df = materialize(quarantined_df)
    log.info(
        "%s: %d repaired positions are not in quarantine",
        feed.name,
        latest_df.join(quarantined_df, POSITION, "anti").count(),
    )
    repaired_df = latest_df.join(quarantined_df, POSITION, "semi")
    unchanged_df = quarantined_df.join(latest_df, POSITION, "anti")
    return repaired_df.withColumn("repaired", lit(True)).union(
        unchanged_df.withColumn("repaired", lit(False))
    )


def _to_raw_feed_rows(
    warehouse: Warehouse, orphans_df: DataFrame, feed: Feed
) -> DataFrame:
    """Convert table rows back to raw feed rows that load to the same values."""
    if DIM_ITEMS.key in orphans_df.columns:
        orphans_df = orphans_df.join(warehouse.items, DIM_ITEMS.key)
    df = orphans_df.withColumnRenamed("preference_description", "preference")
    df = df.select(POSITION, *(col(name).cast("string") for name in feed.columns))
    timestamp_cols = (field.name for field in feed.fields_of(FieldKind.TIMESTAMP))
    return df.withColumns(
        {
            name: regexp_replace(name, r"(\d+)-(\d+)-(\d+)", "$3/$2/$1")
            for name in timestamp_cols
        }
    )


def _plan_outcomes(
    warehouse: Warehouse,
    run_name: str,
    run_type: str,
    read_feed: FeedReader,
    waits: Column,
) -> OutcomesByTable:
    """Compute and journal each table's outcomes. ``waits`` selects the quarantined orphans to retain and revalidate."""
    spark, outcomes = warehouse.spark, {}
    incoming = without_unfit_rows(FeedStar(spark, read_feed, warehouse.calendar))
    source_delivery = lit(run_name if run_type == "delivery" else None).cast("string")

    def validate_candidates(table: Table) -> DataFrame:
        orphan_dfs = (
            [warehouse.quarantined(table.name).drop(BROKEN_KEY)]
            if table.foreign_keys
            else []
        )
        pending_dfs = [
            df.filter(waits).withColumn("was_waiting", lit(True)) for df in orphan_dfs
        ]
        existing_df = union_all(
            [
                warehouse.table(table),
                *(orphan_dfs if table.is_numbered else pending_dfs),
            ]
        )
        new_df = _select_new_rows(incoming, table, existing_df, store).withColumns(
            {DELIVERY: source_delivery, "was_waiting": lit(False)}
        )
        candidates_df = union_all([new_df, *pending_dfs])
        return mark_orphans(
            store(candidates_df) if table.foreign_keys else candidates_df,
            table,
            incoming,
            store,
        )

    with temporary_tables(spark) as store:
        for layer in LOAD_LAYERS:
            feed_tables = [table for table in layer if table.feed]
            outcomes |= map_concurrently(
                spark,
                feed_tables,
                lambda table: Journal(warehouse, table, run_name).plan(
                    run_type, lambda: validate_candidates(table)
                ),
            )
            incoming = incoming.with_stored(
                {
                    table: union_all(
                        [warehouse.table(table), sound_rows(outcomes[table])]
                    )
                    for table in feed_tables
                }
            )
    return outcomes


def _select_new_rows(
    incoming: FeedStar, table: Table, existing_df: DataFrame, store: Store
) -> DataFrame:
    """Return incoming rows with keys not in ``existing_df``, or with surrogate keys continuing from its maximum."""
    if not table.is_numbered:
        df = incoming.built(table)
        delivered_df = (
            df.filter(col(POSITION) < DEFAULT_ROW_POSITION)
            if table == DIM_CAMPAIGNS
            else df
        )
        return find_new_rows(store(delivered_df), existing_df, table.key)
    if table == DIM_ITEMS:
        new_items_df = item_names(incoming.raw(table.feed)).join(
            existing_df, "item_name", "left_anti"
        )
        df = number_rows(store(new_items_df), table.key, POSITION)
    else:
        df = incoming.built(table)
    return df.withColumn(
        table.key, col(table.key) + (existing_df.agg(F.max(table.key)).first()[0] or 0)
    )


def _publish(
    warehouse: Warehouse,
    run_name: str,
    outcomes: OutcomesByTable,
    loaded_at: datetime | None,
    before_append: Callable[[Table], None] = lambda table: None,
) -> None:
    load_timestamp = load_time(loaded_at)

    def publish_table(table: Table) -> None:
        journal = Journal(warehouse, table, run_name)
        if not journal.is_applied:
            before_append(table)
            if table.foreign_keys:
                warehouse.quarantine(
                    table.name, orphaned_rows(outcomes[table]).drop("was_waiting")
                )
            journal.add(stamp(sound_rows(outcomes[table]), table, load_timestamp))

    for layer in LOAD_LAYERS:
        map_concurrently(warehouse.spark, outcomes.keys() & layer, publish_table)
