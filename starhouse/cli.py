"""The command line: ``python -m starhouse <command>``."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse import catalog
from starhouse.incremental import (
    admission,
    deliveries,
    revenue_summary,
    tier_history,
    timings,
)
from starhouse.incremental.compaction import TARGET_FILE_BYTES, compact_orders
from starhouse.incremental.erasure import erase_lapsed_member_data
from starhouse.model.calendar import DEFAULT_CALENDAR, Calendar
from starhouse.model.feeds import (
    FEEDS,
    MEMBER_FEED,
    ORDER_FEED,
    ORDER_STATUS_FEED,
    Feed,
)
from starhouse.model.tables import (
    DIM_MEMBERS,
    FACT_ORDER_STATUS,
    FACT_ORDERS,
    TABLES,
    Table,
)
from starhouse.plans import exports
from starhouse.plans.builds import FeedStar
from starhouse.plans.loads import land_csv_feed, load_tables, quarantine_violations
from starhouse.plans.refresh import (
    RefreshRefused,
    full_refresh,
    initialize,
    strict_refresh,
)
from starhouse.quality.findings import with_verdicts
from starhouse.reports import scripts
from starhouse.reports.fulfilment import ORDER_TIMINGS, store_order_timings
from starhouse.session import create_session
from starhouse.sources import csv_files, files
from starhouse.sources.csv_feeds import Annotator, csv_feeds
from starhouse.sources.database import Database
from starhouse.sources.feeds import FeedReader, empty_feeds, parquet_feeds
from starhouse.sources.warehouse import UnfinishedChange, Warehouse

log = logging.getLogger(__name__)

PREVIEW_ROWS = 50


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a refresh or a delivery was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starhouse").setLevel(logging.INFO)
    try:
        args.command(create_session(), args)
    except (RefreshRefused, UnfinishedChange) as refusal:
        log.error("%s", refusal)
        return 1
    return 0


def init(spark: SparkSession, args: Namespace) -> None:
    """Create an empty warehouse: the calendar, the default store and the default campaign."""
    warehouse = Warehouse(spark, args.warehouse)
    if warehouse.holds(FACT_ORDERS):
        raise SystemExit(
            f"{args.warehouse} already holds a warehouse; use refresh to replace its rows"
        )
    initialize(warehouse, Calendar(*args.calendar))
    warehouse.row_counts()


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all nine tables from the six feeds, checking their constraints first."""
    warehouse = Warehouse(spark, args.warehouse)
    raw = _read_feeds(spark, args, FEEDS, with_verdicts)
    rebuild = strict_refresh if args.strict else full_refresh
    rebuild(warehouse, raw, Calendar(*args.calendar)).show(truncate=False)
    _update_dependent_tables(warehouse, TABLES)


def load(spark: SparkSession, args: Namespace) -> None:
    """Replace one table from its feed, without checking lengths or foreign keys."""
    (table,) = (table for table in TABLES if table.name == args.name)
    feeds = [table.feed] if table.feed else []
    warehouse = Warehouse(spark, args.warehouse)
    raw = _read_feeds(spark, args, feeds)
    quarantine_violations(warehouse, raw, feeds)
    load_tables(warehouse, raw, [table], Calendar(*args.calendar))
    warehouse.row_counts([table])
    _update_dependent_tables(warehouse, [table])


def apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a later delivery, also to the revenue summary, tier history and timings if the warehouse has them."""
    feed, job = catalog.DELIVERIES[args.name]
    warehouse = Warehouse(spark, args.warehouse)
    delivery = deliveries.Delivery(
        args.delivery, _read_feeds(spark, args, [feed])(feed)
    )
    changes = job(warehouse, delivery)
    if feed == ORDER_FEED and warehouse.holds(revenue_summary.REVENUE_SUMMARY):
        revenue_summary.update(warehouse, delivery, changes)
    if feed == MEMBER_FEED and warehouse.holds(tier_history.MEMBER_TIER_HISTORY):
        tier_history.merge(warehouse, delivery)
    if feed in (ORDER_FEED, ORDER_STATUS_FEED) and warehouse.holds(ORDER_TIMINGS):
        timings.update(warehouse, f"{delivery.name}.{feed.name}", changes)
    log.info("%s: %d rows added or changed", delivery.name, changes.count())


def extend(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of several feeds to a refreshed star, keeping its constraints and releasing orphans."""
    warehouse = Warehouse(spark, args.warehouse)
    chosen = [feed for feed in FEEDS if feed.name in args.only]
    raw = _read_feeds(spark, args, chosen)
    nothing = empty_feeds(spark)
    delivered = {feed: raw(feed) if feed in chosen else nothing(feed) for feed in FEEDS}
    outcomes = admission.apply_delivery(warehouse, args.delivery, delivered.__getitem__)
    admission.delivery_report(warehouse, outcomes).show(truncate=False)
    _update_dependent_tables(warehouse, TABLES)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Try the rows that the last refresh set aside again, with corrections."""
    warehouse = Warehouse(spark, args.warehouse)
    _write_or_show(
        admission.apply_repairs(warehouse, args.run, spark.read.parquet(args.repairs)),
        args,
    )
    _update_dependent_tables(warehouse, TABLES)


def infer(spark: SparkSession, args: Namespace) -> None:
    """Give the unknown members of the stored orders a placeholder."""
    log.info(
        "%d placeholders added",
        deliveries.infer_members(Warehouse(spark, args.warehouse), args.run).count(),
    )


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase lapsed members from the star, keeping their orders as guest orders."""
    erase_lapsed_member_data(Warehouse(spark, args.warehouse), args.cutoff, args.run)


def land(spark: SparkSession, args: Namespace) -> None:
    """Store one CSV feed as Parquet in the warehouse's folder feeds, setting malformed records aside."""
    (feed,) = (feed for feed in FEEDS if feed.name == args.name)
    sound, malformed = land_csv_feed(
        Warehouse(spark, args.warehouse), args.feeds, feed, args.strict
    )
    log.info(
        "%s: %d records landed, %d malformed",
        feed.name,
        sound.count(),
        malformed.count(),
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of the order fact."""
    compact_orders(Warehouse(spark, args.warehouse), args.run, args.file_bytes).show(
        PREVIEW_ROWS
    )


def derive(spark: SparkSession, args: Namespace) -> None:
    """Build or rebuild a table that is derived from the star."""
    catalog.DERIVED_TABLES[args.name](Warehouse(spark, args.warehouse))


def check(spark: SparkSession, args: Namespace) -> None:
    """Examine the six feeds without loading them."""
    star = FeedStar(spark, _read_feeds(spark, args, FEEDS), Calendar(*args.calendar))
    _write_or_show(catalog.CHECKS[args.name](star), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a report or an analysis on a stored warehouse."""
    _write_or_show(catalog.REPORTS[args.name](Warehouse(spark, args.warehouse)), args)


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the time before a cut-off and predict the time from then on."""
    _write_or_show(
        catalog.PREDICTIONS[args.name](Warehouse(spark, args.warehouse), args.cutoff),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a file of SQL statements on a stored warehouse and write each result."""
    script = (
        files.read_text(spark, args.file) if args.file else scripts.standard_script()
    )
    results = scripts.run_script(
        Warehouse(spark, args.warehouse), script, args.output, args.output_format
    )
    for statement, rows in results.items():
        log.info("%s: %d rows", statement.label, rows.count())


def export(spark: SparkSession, args: Namespace) -> None:
    """Replace the nine tables of a relational database, and show control totals read back from it."""
    properties = (
        json.loads(files.read_text(spark, args.properties)) if args.properties else {}
    )
    database = Database(spark, args.url, properties, args.connections)
    exports.export_to_database(Warehouse(spark, args.warehouse), database)
    exports.control_totals(database).show(truncate=False)


def signups(spark: SparkSession, args: Namespace) -> None:
    """Parse a folder of sign-up files, each by its own header, flagging malformed lines."""
    _write_or_show(
        csv_files.parse_records(csv_files.read_lines(spark, args.folder), MEMBER_FEED),
        args,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on an inbox of Parquet feed files."""
    job = catalog.STREAMS[args.name](Warehouse(spark, args.warehouse))
    job.start(args.inbox, args.every, args.max_files).awaitTermination()
    _write_or_show(job.result(), args)


def _read_feeds(
    spark: SparkSession,
    args: Namespace,
    feeds: Sequence[Feed],
    annotate: Annotator | None = None,
) -> FeedReader:
    if args.feed_format == "parquet":
        return parquet_feeds(spark, args.feeds)
    return csv_feeds(spark, args.feeds, feeds, annotate=annotate)


def _update_dependent_tables(warehouse: Warehouse, reloaded: Sequence[Table]) -> None:
    """Tables that are kept current from changes must not miss a reload, or every later update is off."""
    if FACT_ORDERS in reloaded and warehouse.holds(revenue_summary.REVENUE_SUMMARY):
        revenue_summary.build(warehouse)
    if DIM_MEMBERS in reloaded and warehouse.holds(tier_history.MEMBER_TIER_HISTORY):
        tier_history.sync_after_reload(warehouse)
    if {FACT_ORDERS, FACT_ORDER_STATUS} & set(reloaded) and warehouse.holds(
        ORDER_TIMINGS
    ):
        store_order_timings(warehouse)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.save(
            args.output,
            args.output_format,
            **scripts.RESULT_FORMATS[args.output_format],
        )
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="starhouse", description="Load and analyse a restaurant chain's warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable,
        *groups: Callable[[ArgumentParser], None],
        names: Iterable[str] = (),
    ):
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(command=run)
        if names := list(names):
            options.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for add_group in groups:
            add_group(options)
        return options

    command(init, _warehouse_option, _calendar_option)
    command(
        load,
        _feed_options,
        _warehouse_option,
        _calendar_option,
        names=(table.name for table in TABLES),
    )
    command(
        check, _feed_options, _calendar_option, _output_options, names=catalog.CHECKS
    )
    command(derive, _warehouse_option, names=catalog.DERIVED_TABLES)
    command(report, _warehouse_option, _output_options, names=catalog.REPORTS)

    options = command(refresh, _feed_options, _warehouse_option, _calendar_option)
    options.add_argument(
        "--strict", action="store_true", help="fail on any violation, changing nothing"
    )

    options = command(apply, _feed_options, _warehouse_option, names=catalog.DELIVERIES)
    options.add_argument(
        "--delivery", required=True, help="a name by which a repeat is recognised"
    )

    names = [feed.name for feed in FEEDS]
    options = command(extend, _feed_options, _warehouse_option)
    options.add_argument(
        "--delivery", required=True, help="a name by which a repeat is recognised"
    )
    options.add_argument(
        "--only",
        nargs="+",
        choices=names,
        default=names,
        help="the feeds that were delivered",
    )

    options = command(land, names=names)
    options.add_argument("feeds", help="the folder that holds the CSV feed")
    _warehouse_option(options)
    options.add_argument(
        "--strict",
        action="store_true",
        help="fail on any malformed record, storing no feed",
    )

    options = command(repair, _warehouse_option, _run_option, _output_options)
    options.add_argument(
        "repairs",
        help="a Parquet table of corrected rows and the positions that they replace",
    )

    command(infer, _warehouse_option, _run_option)

    options = command(erase, _warehouse_option, _run_option)
    options.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="who lapsed before this day goes",
    )

    options = command(compact, _warehouse_option, _run_option)
    options.add_argument(
        "--file-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size that files should have",
    )

    options = command(
        predict, _warehouse_option, _output_options, names=catalog.PREDICTIONS
    )
    options.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        required=True,
        help="the first day to predict",
    )

    options = command(sql, _warehouse_option)
    _output_options(options, required=True)
    options.add_argument(
        "--file", help="the SQL file; by default the four standard reports"
    )

    options = command(export, _warehouse_option)
    options.add_argument("url", help="the database's JDBC URL")
    options.add_argument(
        "--properties", help="a JSON file of connection properties, such as the user"
    )
    options.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )

    options = command(signups, _output_options)
    options.add_argument("folder", help="the folder of CSV files")

    options = command(stream, _warehouse_option, _output_options, names=catalog.STREAMS)
    options.add_argument(
        "--inbox", required=True, help="a folder with one subfolder of files per feed"
    )
    options.add_argument(
        "--every", help="keep running, and look for files this often, as in '1 minute'"
    )
    options.add_argument(
        "--max-files", type=int, help="the most files of a feed in one batch"
    )
    return parser


def _warehouse_option(options: ArgumentParser) -> None:
    options.add_argument("warehouse", help="the warehouse's root folder")


def _run_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--run", required=True, help="a new name, or that of a run to complete"
    )


def _feed_options(options: ArgumentParser) -> None:
    options.add_argument("feeds", help="the folder that holds the feeds")
    options.add_argument("--feed-format", choices=("csv", "parquet"), default="csv")


def _calendar_option(options: ArgumentParser) -> None:
    default = (DEFAULT_CALENDAR.start, DEFAULT_CALENDAR.end)
    options.add_argument(
        "--calendar",
        nargs=2,
        type=date.fromisoformat,
        default=default,
        metavar=("FROM", "TO"),
    )


def _output_options(options: ArgumentParser, required: bool = False) -> None:
    options.add_argument(
        "--output",
        required=required,
        help="a new folder to write to, instead of a preview",
    )
    options.add_argument(
        "--output-format", choices=scripts.RESULT_FORMATS, default="parquet"
    )
