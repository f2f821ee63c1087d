"""SCD Type 2 history of membership tiers, preserving values that the member dimension overwrites.

A membership term consists of a ``member_id``, a ``join_date`` and a ``membership_type``. Consecutive terms
with the same tier are merged into one validity period.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, date_sub, explode, lead, lit, sort_array

from starhouse.incremental.deliveries import Delivery
from starhouse.incremental.journal import Journal
from starhouse.model.feeds import MEMBER_FEED, POSITION
from starhouse.model.tables import DIM_MEMBERS, Attribute, Table
from starhouse.operators.cleaning import parse_valid_rows
from starhouse.operators.keys import last_per_key
from starhouse.operators.runs import assign_run_ids
from starhouse.sources.warehouse import Warehouse

# term_starts holds the start dates of the terms merged into a period, because a later delivery may split
# the period by correcting one term or inserting another between two.
MEMBER_TIER_HISTORY = Table(
    "member_tier_history",
    (
        Attribute("member_id", "string"),
        Attribute("version", "int"),
        Attribute("membership_type", "string"),
        Attribute("valid_from", "date"),
        Attribute("valid_to", "date"),
        Attribute("is_current", "boolean"),
        Attribute("term_starts", "array<date>"),
    ),
)

_TERM_COLUMNS = ["member_id", "join_date", "membership_type"]


def extract_terms(raw_members: DataFrame) -> DataFrame:
    """Extract membership terms and their feed positions from the valid raw member rows."""
    return parse_valid_rows(raw_members, MEMBER_FEED).select(POSITION, *_TERM_COLUMNS)


def merge_terms(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge and deduplicate terms by member and join date, giving precedence to the last incoming row."""
    terms = existing.selectExpr(
        *_TERM_COLUMNS, "struct(false AS incoming, 0L AS position) AS precedence"
    ).unionByName(
        incoming.selectExpr(
            *_TERM_COLUMNS,
            f"struct(true AS incoming, {POSITION} AS position) AS precedence",
        )
    )
    return last_per_key(terms, ["member_id", "join_date"], "precedence").select(
        _TERM_COLUMNS
    )


def build_validity_periods(terms: DataFrame) -> DataFrame:
    """Build contiguous validity periods per member. At most one term per day keeps window partitions small."""
    runs = (
        assign_run_ids(
            terms.select(_TERM_COLUMNS),
            "version",
            by=["member_id"],
            order="join_date",
            value="membership_type",
        )
        .groupBy("member_id", "version", "membership_type")
        .agg(
            F.min("join_date").alias("valid_from"),
            sort_array(collect_list("join_date")).alias("term_starts"),
        )
    )
    next_start = lead("valid_from").over(
        Window.partitionBy("member_id").orderBy("version")
    )
    periods = runs.withColumns(
        {"valid_to": date_sub(next_start, 1), "is_current": next_start.isNull()}
    )
    return periods.select(MEMBER_TIER_HISTORY.columns)


def build(warehouse: Warehouse) -> None:
    """Initialise the history with one open-ended period for each stored member."""
    warehouse.load(MEMBER_TIER_HISTORY, build_validity_periods(warehouse.members))


def merge(warehouse: Warehouse, delivery: Delivery) -> None:
    """Merge a member delivery into the history, recomputing only the members it contains."""
    _merge(warehouse, delivery.name, extract_terms(delivery.rows))


def sync_after_reload(warehouse: Warehouse) -> None:
    """Merge a reloaded member dimension into the history, preserving terms no longer in the dimension."""
    _merge(
        warehouse,
        warehouse.load_id(DIM_MEMBERS),
        warehouse.members.withColumn(POSITION, lit(0)),
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return the stored validity periods. Each member's current period has a null ``valid_to``."""
    return warehouse.table(MEMBER_TIER_HISTORY).drop("term_starts")


def _merge(warehouse: Warehouse, change_name: str, incoming: DataFrame) -> None:
    def recompute_periods() -> DataFrame:
        affected_periods = warehouse.table(MEMBER_TIER_HISTORY).join(
            incoming.select("member_id").distinct(), "member_id"
        )
        return build_validity_periods(
            merge_terms(
                affected_periods.withColumn("join_date", explode("term_starts")),
                incoming,
            )
        )

    journal = Journal(warehouse, MEMBER_TIER_HISTORY, change_name)
    journal.replace_keys(journal.plan("merge", recompute_periods))
