"""Land text files as Parquet, assigning each row its position in the delivery."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    xxhash64,
)

from starhouse.model.feeds import POSITION
from starhouse.sources.scratch import Store, materialize

FILE_PATH = "file_path"
FILE_START = "file_start"


def list_files(spark: SparkSession, path: str, **options: bool) -> DataFrame:
    """Return the ``file_path`` of each file a scan with these options would read, without opening any."""
    return spark.read.load(path, "binaryFile", **options).select(
        col("_metadata.file_path").alias(FILE_PATH)
    )


def land_with_positions(
    scan_df: DataFrame,
    listing: DataFrame,
    columns: Sequence[Column | str],
    file_columns: Sequence[Column] = (),
    store: Store = materialize,
) -> DataFrame:
    """Select ``columns`` from a file scan, adding ``feed_pos`` and ``file_start`` (the file's first position).

    Positions start at 1 and continue across files in natural sort order of their paths.
    The text is scanned once, in parallel splits. Later passes read the landed copy, so positions
    stay stable even if the cluster is resized in between.

    Args:
        listing: The ``list_files`` result for the scan. Rows store only a path hash, as a path is longer than most rows.
        file_columns: Extra columns derived from ``file_path``, computed once per split.
    """
    path_hash = xxhash64("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    split_columns = [
        path_hash.bitwiseXOR(block_start).alias("_split"),
        block_start.alias("_start"),
    ]
    landed_df = store(
        scan_df.select(
            *columns, *split_columns, monotonically_increasing_id().alias("_row")
        )
    )
    # One row per input split, so this is no larger than the split list Spark built to plan the scan.
    splits = landed_df.groupBy("_start", "_split").agg(
        count("*").alias("rows"), F.max("_row").alias("last")
    )
    splits = splits.join(
        listing, xxhash64(FILE_PATH) == expr("_split ^ _start"), "left"
    )
    splits = splits.withColumn(
        FILE_PATH,
        coalesce(FILE_PATH, raise_error("The files changed while being landed")),
    )
    file_sort_keys = [_natural_sort_key(FILE_PATH), FILE_PATH]
    splits = splits.withColumn(
        "rows_so_far", F.sum("rows").over(Window.orderBy(*file_sort_keys, "_start"))
    )
    file_start = (
        F.min(expr("rows_so_far - rows + 1"))
        .over(Window.partitionBy(FILE_PATH))
        .alias(FILE_START)
    )
    offset = expr("rows_so_far - last AS _shift")
    split_offsets = store(splits.select("_split", offset, file_start, *file_columns))
    positioned_df = landed_df.join(split_offsets, "_split").withColumn(
        POSITION, expr("_row + _shift")
    )
    return positioned_df.drop("_start", "_split", "_row", "_shift")


def _natural_sort_key(column: str) -> Column:
    padded = regexp_replace(column, r"\d+", "0" * 12 + "$0")
    return regexp_replace(padded, r"0*(\d{12,})", "$1")
