"""Read and write feeds as CSV with headers, one ``<stem>.csv`` file or ``<stem>`` folder per feed.

Spark's CSV reader either breaks records at quoted newlines or cannot split a file, and it tolerates malformed
quoting. Files are therefore read as lines, in parallel splits. The few lines with unbalanced quotes are then
paired into multiline records, and malformed records are kept as raw text instead of being parsed leniently.
"""

import csv
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    last,
    lit,
    regexp_count,
    shiftright,
    sort_array,
    struct,
    substring,
    when,
)

from starhouse.concurrency import map_concurrently
from starhouse.functions.csv_text import (
    closes_multiline_field,
    opens_multiline_field,
    quote,
    split_raw_fields,
    unquote,
)
from starhouse.model.feeds import FEEDS, POSITION, RECORD_FAULT, RECORD_TEXT, Feed
from starhouse.operators import lookup
from starhouse.operators.frames import all_of
from starhouse.operators.running import ROW_BLOCK_BITS, number_rows
from starhouse.session import compilable_code
from starhouse.sources import files
from starhouse.sources.feeds import FeedReader
from starhouse.sources.landing import (
    FILE_PATH,
    FILE_START,
    land_with_positions,
    list_files,
)
from starhouse.sources.scratch import Store, materialize

# Quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_FILE = 2_000_000

# Quotes further apart than this are treated as two quoting errors rather than one multiline field.
MAX_RECORD_LINES = 10_000

# Adds derived columns to a feed. Each value depends only on the fields of its own row.
Annotator = Callable[[DataFrame, Feed], DataFrame]


def read_csv_feed(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    store: Store = materialize,
    annotate: Annotator | None = None,
) -> DataFrame:
    """Read a feed's raw rows as strings, matching columns by header name and ignoring extra columns.

    Every file must start with the same header line. Newlines in quoted fields are preserved. A malformed
    record gets ``surplus_fields`` or ``broken_quotes`` in ``record_fault``, its raw text in ``record_text``
    and null field values, so every load quarantines it.

    Args:
        annotate: Adds derived columns, which are computed and stored in the same pass over the files.
    """
    single_file = files.join(folder, f"{feed.csv_stem}.csv")
    path = (
        single_file
        if files.exists(spark, single_file)
        else files.join(folder, feed.csv_stem)
    )
    scan_df = spark.read.text(path, lineSep="\n")
    first_line = scan_df.first()
    header = next(csv.reader([first_line.value]), []) if first_line else []
    if missing_columns := [
        field.header for field in feed.fields if field.header not in header
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    def parse(df: DataFrame) -> DataFrame:
        fields = _parse_fields(df, len(header))
        return (
            annotate(fields.withColumns(_values(feed, header)), feed).drop(
                *feed.columns
            )
            if annotate
            else fields
        )

    text_df = scan_df.withColumn("text", F.col("value"))
    parsed_df = parse(text_df)
    annotation_cols = parsed_df.drop(
        *_parse_fields(text_df, len(header)).columns
    ).columns
    matches_header = all_of(
        F.col(f"_{i}").eqNullSafe(name) for i, name in enumerate(header)
    )
    columns = [
        *parsed_df.drop(*scan_df.columns, "text").columns,
        F.col("text").endswith("\r").alias("has_return"),
        (matches_header & F.col("width").eqNullSafe(len(header))).alias("conforms"),
        (F.col("width").isNull() & (regexp_count("text", lit('"')) % 2 == 1)).alias(
            "is_odd"
        ),
    ]
    lines = land_with_positions(
        parsed_df,
        list_files(spark, path),
        columns,
        [F.col(FILE_PATH).alias("file")],
        store,
    )

    is_header = F.col(POSITION) == F.col(FILE_START)
    first_invalid_header = F.min(when(is_header & ~F.col("conforms"), F.col(POSITION)))
    invalid_header_pos, unbalanced_count = lines.agg(
        first_invalid_header, count_if("is_odd")
    ).first()
    if invalid_header_pos:
        file_path = lines.filter(F.col(POSITION) == invalid_header_pos).first().file
        raise ValueError(
            f"In {file_path}, the header does not conform to that of the feed's other files"
        )

    lines = lines.filter(~is_header)
    records = (
        _merge_multiline_records(lines, len(header), parse, store)
        if unbalanced_count
        else lines
    )
    return _map_feed_columns(
        records.filter("quoted IS NOT NULL OR width > 1 OR _0 <> ''"),
        feed,
        header,
        annotation_cols,
    )


def csv_feeds(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    store: Store = materialize,
    annotate: Annotator | None = None,
) -> FeedReader:
    """Land the feeds of a CSV delivery concurrently and return a reader for them."""
    with compilable_code(spark):
        return map_concurrently(
            spark,
            feeds,
            lambda feed: read_csv_feed(spark, folder, feed, store, annotate),
        ).__getitem__


def write_csv_feeds(
    spark: SparkSession,
    feed_reader: FeedReader,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
) -> None:
    """Write feeds as a CSV delivery. Reading the files in name order preserves each feed's row order."""

    def write_feed(feed: Feed) -> None:
        sorted_df = feed_reader(feed).orderBy(POSITION)
        renamed_df = sorted_df.selectExpr(
            *(f"{field.name} AS {field.header}" for field in feed.fields)
        )
        writer = renamed_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE)
        writer.csv(files.join(folder, feed.csv_stem), lineSep="\n", **CSV_DIALECT)

    map_concurrently(spark, feeds, write_feed)


def _parse_fields(records: DataFrame, num_columns: int) -> DataFrame:
    """Split ``text`` into columns ``_0``, ``_1``, etc. ``width`` is the field count, or null if parsing fails.

    If the text contains quotes, ``quoted`` has one digit per column, 1 if that field was quoted. The raw text
    is retained in ``kept_text`` only if it cannot be reconstructed from these columns.
    """
    fields = split_raw_fields(expr(_strip_trailing_cr("text")))
    quoted_flags = (
        when(get("fields", i).startswith('"'), "1").otherwise("0")
        for i in range(num_columns)
    )
    parsed_df = records.withColumn("fields", fields).withColumns(
        {
            **{f"_{i}": unquote(get("fields", i)) for i in range(num_columns)},
            "quoted": when(F.col("text").contains('"'), concat(*quoted_flags)),
            "width": array_size("fields"),
            "kept_text": expr(f"IF(array_size(fields) <= {num_columns}, NULL, text)"),
        }
    )
    return parsed_df.drop("fields")


def _line_text(num_columns: int) -> Column:
    """Reconstruct the original text of a landed line."""
    cells = [
        (F.col(f"_{i}"), substring("quoted", i + 1, 1) == "1")
        for i in range(num_columns)
    ]
    fields = [when(is_quoted, quote(cell)).otherwise(cell) for cell, is_quoted in cells]
    return coalesce(
        "kept_text",
        concat(concat_ws(",", *fields), when(F.col("has_return"), "\r").otherwise("")),
    )


def _merge_multiline_records(
    lines: DataFrame,
    num_columns: int,
    parse: Callable[[DataFrame], DataFrame],
    store: Store,
) -> DataFrame:
    """Merge the lines of each multiline record into a single row.

    A record's first and last lines have unbalanced quotes and are materialized separately. The remaining
    lines are only scanned for record interiors, and are not shuffled if those positions can be broadcast.
    """
    text = F.col("kept_text")
    boundary_flags = opens_multiline_field(text).alias("opens"), closes_multiline_field(
        text
    ).alias("closes")
    unbalanced_lines = store(
        lines.filter("is_odd").select(
            FILE_START, POSITION, text.alias("text"), *boundary_flags
        )
    )
    spans = store(_find_multiline_spans(unbalanced_lines.drop("text"), store))
    boundary_lines = unbalanced_lines.join(
        spans.withColumnRenamed("last", POSITION), POSITION, "left"
    )
    boundary_lines = boundary_lines.select(
        coalesce("first", POSITION).alias("first"), POSITION, "text"
    )

    interior_positions_sql = f"explode(sequence(first + 1, last - 1)) AS {POSITION}"
    interior_positions = store(
        spans.filter("last - first > 1").selectExpr("first", interior_positions_sql)
    )
    balanced_lines = lines.filter("NOT is_odd").drop(
        FILE_START, "file", "conforms", "is_odd"
    )
    if lookup.estimate_table_bytes(interior_positions) <= lookup.BROADCAST_BYTES:
        balanced_lines = balanced_lines.join(
            broadcast(interior_positions), POSITION, "left"
        )
    else:
        balanced_lines = store(
            balanced_lines.join(interior_positions.hint("merge"), POSITION, "left")
        )

    parts = boundary_lines.union(
        balanced_lines.filter("first IS NOT NULL").select(
            "first", POSITION, _line_text(num_columns)
        )
    )
    record_text = array_join(
        sort_array(collect_list(struct(POSITION, "text")))["text"], "\n"
    )
    merged_records = store(
        parse(parts.groupBy("first").agg(record_text).toDF(POSITION, "text")).drop(
            "text"
        )
    )
    return (
        balanced_lines.filter("first IS NULL")
        .select(merged_records.columns)
        .union(merged_records)
    )


def _find_multiline_spans(unbalanced_lines: DataFrame, store: Store) -> DataFrame:
    """Pair each line that opens a multiline field with the file's next unbalanced line, if that line closes it."""
    boundary_lines = store(number_rows(unbalanced_lines, "n", POSITION, [FILE_START]))
    # A line that could open or close a field (e.g. a lone quote) is resolved by parity from the last unambiguous line.
    opening_parity = last(
        expr("IF(opens AND closes, NULL, (n + int(NOT opens)) % 2)"), ignorenulls=True
    )
    block_window = Window.partitionBy(
        FILE_START, shiftright("n", ROW_BLOCK_BITS)
    ).orderBy("n")
    has_opening_parity = F.col("n") % 2 == coalesce(
        opening_parity.over(block_window), lit(1)
    )
    boundary_lines = boundary_lines.withColumn(
        "opens", F.col("opens") & has_opening_parity
    )
    starts = boundary_lines.filter("opens").selectExpr(
        FILE_START, "n", f"{POSITION} AS first"
    )
    ends = boundary_lines.filter("closes AND NOT opens").selectExpr(
        FILE_START, "n - 1 AS n", f"{POSITION} AS last"
    )
    return (
        starts.join(ends, [FILE_START, "n"])
        .filter(f"last - first < {MAX_RECORD_LINES}")
        .select("first", "last")
    )


def _values(feed: Feed, header: list[str]) -> dict[str, Column]:
    columns = {field.name: f"_{header.index(field.header)}" for field in feed.fields}
    return {
        name: expr(f"IF(width <= {len(header)} AND {col} <> '', {col}, NULL)")
        for name, col in columns.items()
    }


def _map_feed_columns(
    records: DataFrame, feed: Feed, header: list[str], annotation_cols: list[str]
) -> DataFrame:
    fault_sql = f"CASE WHEN width IS NULL THEN 'broken_quotes' WHEN width > {len(header)} THEN 'surplus_fields' END"
    text_sql = f"IF(width <= {len(header)}, NULL, {_strip_trailing_cr('kept_text')})"
    return records.withColumns(_values(feed, header)).selectExpr(
        POSITION,
        *feed.columns,
        f"{fault_sql} AS {RECORD_FAULT}",
        f"{text_sql} AS {RECORD_TEXT}",
        *annotation_cols,
    )


def _strip_trailing_cr(column: str) -> str:
    return (
        rf"IF(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )
