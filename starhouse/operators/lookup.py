"""Skew-tolerant lookup joins. Data is broadcast only when its size has a known upper bound."""

from collections.abc import Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from starhouse.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20
FIELD_BYTES = 16

# Limits on the number of hot keys broadcast to avoid a shuffle, and on the size of each broadcast row.
FREQUENT_KEYS = 10_000
_HOT_KEY_ROW_BYTES = 1024

_SALTS_PER_PARTITION = 4


def estimate_table_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a stored table with no nested columns."""
    return table.agg(F.sum(_row_bytes(table))).first()[0] or 0


def broadcast_if_small(table: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if the table is small enough. ``size`` is an upper bound in bytes, estimated if omitted."""
    return (
        broadcast(table)
        if (estimate_table_bytes(table) if size is None else size) <= BROADCAST_BYTES
        else table
    )


def lookup_join(
    df: DataFrame,
    values: DataFrame,
    on: Sequence[str],
    salt_by: str,
    size: float = inf,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``values``, which has one row per key, without sending all rows of a key to one task.

    A small lookup table is broadcast. Otherwise ``df`` is salted and each lookup row is replicated only
    to the salts that occur for its key, so a rare key needs one copy and a hot key is spread across all tasks.

    Args:
        salt_by: Column hashed to compute the salt. It should vary between rows with the same key.
        size: An upper bound on the size of ``values`` in bytes, if known.
        how: ``inner`` or ``left``.
    """
    if size <= BROADCAST_BYTES:
        return df.join(broadcast(values), list(on), how)
    num_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_values = salted.select(*on, "_salt").distinct().join(values, list(on))
    return salted.join(replicated_values, [*on, "_salt"], how).drop("_salt")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    """Left join facts to a stored dimension, shuffling as few fact rows as possible.

    Even when a dimension is too large to broadcast, most facts reference a few hot keys, such as the menu
    items among all item names. Those dimension rows are broadcast, and only the remaining facts are shuffled.

    Args:
        keys_from: A DataFrame with the same keys as ``facts`` that is cheaper to compute key frequencies from.
    """
    if estimate_table_bytes(dimension) <= BROADCAST_BYTES:
        return facts.join(broadcast(dimension), key, "left")
    key_counts = (facts if keys_from is None else keys_from).groupBy(key).count()
    hot_lookup = (
        key_counts.orderBy(desc("count"), key)
        .limit(FREQUENT_KEYS)
        .select(key)
        .join(dimension, key, "left")
    )
    hot_lookup = hot_lookup.filter(
        _row_bytes(hot_lookup) <= _HOT_KEY_ROW_BYTES
    ).withColumn("_frequent", lit(True))
    broadcast_joined = facts.join(broadcast(materialize(hot_lookup)), key, "left")
    is_resolved = col("_frequent").isNotNull() | col(key).isNull()
    shuffle_joined = (
        broadcast_joined.filter(~is_resolved)
        .select(facts.columns)
        .join(dimension, key, "left")
    )
    return (
        broadcast_joined.filter(is_resolved)
        .drop("_frequent")
        .unionByName(shuffle_joined)
    )


def _row_bytes(table: DataFrame) -> Column:
    lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(lengths, lit(FIELD_BYTES * len(table.columns)).cast("long"))
