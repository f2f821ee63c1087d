"""Key-based deduplication, change detection and primary key validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    expr,
    first,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from starhouse.model.feeds import POSITION
from starhouse.operators.frames import all_of, any_of

KEY_RANGES = 16


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order: str = POSITION
) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key. ``order`` must be unique within a key."""
    return _deduplicate_by_key(df, key_cols, asc(order))


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order: str = POSITION
) -> DataFrame:
    """Keep the row with the highest ``order`` for each key. ``order`` must be unique within a key."""
    return _deduplicate_by_key(df, key_cols, desc(order))


def find_new_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(
        _filter_by_incoming_keys(existing.select(key), incoming, key), key, "left_anti"
    )


def find_changed_rows(incoming: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return new or changed incoming rows, with the existing row added as the struct ``before``.

    The comparison is null-safe and covers only the columns in ``incoming``.
    """
    previous = _filter_by_incoming_keys(existing, incoming, key).select(
        key, struct(*existing.columns).alias("before")
    )
    is_unchanged = " AND ".join(
        f"`{name}` <=> before.`{name}`" for name in incoming.columns
    )
    return incoming.join(previous, key, "left").filter(f"NOT ({is_unchanged})")


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate primary key values, with their ``count``."""
    return df.groupBy(key).count().filter(f"`{key}` IS NULL OR count > 1")


def find_duplicate_key_blocks(df: DataFrame, key: str) -> DataFrame:
    """Return the blocks of 64 consecutive key values that contain duplicates, plus a null block for any null keys.

    Surrogate keys are dense, so each task reduces its rows to a few bitmaps before the shuffle.
    """
    blocks = df.groupBy(shiftright(key, 6).alias("block"))
    distinct_count = expr(
        f"bit_count(bit_or(shiftleft(1L, int(`{key}` & 63)))) AS distinct_keys"
    )
    return blocks.agg(count("*").alias("count"), distinct_count).filter(
        "block IS NULL OR count > distinct_keys"
    )


def filter_by_key_ranges(existing: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter existing rows to a few ranges covering ``keys``, returning a superset of the matching rows.

    The range predicates are pushed down to the scan. If the files are sorted by the key columns, only pages
    that may contain a match are read, so a small batch does not require a full table scan.
    """
    partitioned = (
        keys.distinct()
        .repartitionByRange(KEY_RANGES, *keys.columns)
        .withColumn("_slice", spark_partition_id())
    )
    bound_exprs = [
        expr(f"string({agg_func}(`{name}`))")
        for name in keys.columns
        for agg_func in ("min", "max")
    ]

    def build_range_predicate(bounds: Sequence[str | None]) -> Column:
        conditions = (
            col(name).isNull()
            | col(name).between(lit(low).cast(dtype), lit(high).cast(dtype))
            for (name, dtype), low, high in zip(
                keys.dtypes, bounds[::2], bounds[1::2], strict=True
            )
        )
        return all_of(conditions)

    predicates = [
        build_range_predicate(row[1:])
        for row in partitioned.groupBy("_slice").agg(*bound_exprs).collect()
    ]
    return existing.filter(any_of([lit(False), *predicates]))


def _filter_by_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: str
) -> DataFrame:
    """Pre-filter the large side with a semi join, which avoids shuffling it when there are few incoming keys."""
    return existing.join(incoming.select(key), key, "left_semi")


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order: Column
) -> DataFrame:
    """Keep the first row for each key in the given order.

    Spark plans this as a window group limit that each task applies *before* the shuffle. As with an
    aggregation, a hot key contributes only one row per task, but this takes half the time and prunes
    unused columns.

    The key columns are recomputed over the window to force a new shuffle in any downstream join on them:
    AQE can split a skewed key on the other side only if both sides come directly from a shuffle.
    """
    window = (
        Window.partitionBy(*key_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    key_exprs = {name: first(name).over(window) for name in key_cols}
    return (
        df.withColumns({**key_exprs, "_place": row_number().over(window)})
        .filter("_place = 1")
        .drop("_place")
    )
