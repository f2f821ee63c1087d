"""Detect likely duplicate member records by fuzzy name matching.

Two members match if they share a join date or an expiration date and their names are within edit
distance 1. To avoid pairwise comparisons, each name is indexed along with all its single-character
deletions. Two names differ by a substitution if and only if deleting the same position makes them
equal, and by an insertion if and only if a deletion from one yields the other. Matching names under
an index key are linked to a single representative, so the cost per member does not grow with the
number of members sharing a date.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, coalesce, explode, expr

from starhouse.functions.parsing import normalize_text
from starhouse.model.star import StarSchema
from starhouse.operators.components import connected_components
from starhouse.sources.scratch import materialize

# Longer index keys are replaced by their 64-character SHA-256 hex digest.
_MAX_UNHASHED_KEY_LENGTH = 63

_DATE_BLOCKING_KEYS = ["date_kind", "day"]


def member_clusters(star: StarSchema) -> DataFrame:
    """Return each member with ``cluster_id`` (the smallest id in its connected component) and ``cluster_size``."""
    normalized_name = normalize_text("member_name").alias("name")
    members = materialize(
        star.members.select(
            "member_id", normalized_name, "join_date", "expiration_date"
        )
    )
    member_dates = members.filter("name <> ''").unpivot(
        ["member_id", "name"], None, *_DATE_BLOCKING_KEYS
    )
    distinct_names = materialize(
        member_dates.groupBy(*_DATE_BLOCKING_KEYS, "name").agg(
            F.min("member_id").alias("bearer")
        )
    )
    exact_matches = member_dates.join(
        distinct_names, [*_DATE_BLOCKING_KEYS, "name"]
    ).select("member_id", "bearer")
    edges = exact_matches.union(
        _single_edit_edges(_filter_by_shared_half(distinct_names))
    )
    return connected_components(members.select("member_id"), edges).toDF(
        "member_id", "cluster_id", "cluster_size"
    )


def _filter_by_shared_half(distinct_names: DataFrame) -> DataFrame:
    """Keep names that share their first or last half with another name in the same date block.

    A single edit leaves one half intact, so most names can be pruned before generating deletions. The half
    length is based on the shorter name of a pair, which is either this name or one character shorter.
    """
    half_hashes = [
        f"xxhash64(date_kind, day, '{side}', {side}(name, {length} DIV 2))"
        for side in ("left", "right")
        for length in ("length(name)", "(length(name) - 1)")
    ]
    indexed_names = distinct_names.withColumn(
        "half", explode(array_distinct(array(*map(expr, half_hashes))))
    )
    shared_halves = materialize(
        indexed_names.groupBy("half").count().filter("count > 1")
    )
    return (
        indexed_names.join(shared_halves, "half", "left_semi").drop("half").distinct()
    )


def _single_edit_edges(distinct_names: DataFrame) -> DataFrame:
    """Return edges connecting names at edit distance 1 within each date block.

    Names differ from their index key by at most one character, which bounds the window partition size.
    """
    deletion_positions = distinct_names.selectExpr(
        "*", "explode(sequence(0, length(name))) AS cut"
    )
    variants = deletion_positions.withColumn(
        "rest", expr("IF(cut = 0, name, overlay(name PLACING '' FROM cut FOR 1))")
    )
    index = variants.withColumn(
        "key",
        expr(f"IF(length(rest) > {_MAX_UNHASHED_KEY_LENGTH}, sha2(rest, 256), rest)"),
    )
    deletion_match = expr("max(IF(cut = 0, bearer, NULL))").over(
        Window.partitionBy(*_DATE_BLOCKING_KEYS, "key")
    )
    substitution_match = F.min("bearer").over(
        Window.partitionBy(*_DATE_BLOCKING_KEYS, "key", "cut")
    )
    return index.withColumn("shorter", deletion_match).select(
        "bearer", coalesce("shorter", substitution_match)
    )
