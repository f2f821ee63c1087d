"""Exact set similarity joins that avoid generating every pair of sets with a frequent element in common.

Counting shared elements requires a self-join on the element, which is quadratic for elements that
appear in many sets, such as an open tab containing every item or a house card used in every store.
Candidate pairs are therefore generated only from *cold* elements, which appear in at most
``HOT_ELEMENT_THRESHOLD`` sets. The remaining *hot* elements are then looked up for those candidates.
A pair can qualify on hot elements alone only if both sets contain enough of them, so only those sets
are compared on hot elements, in tiles of bounded size distributed across the cluster. No pair is
missed and every count is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, expr, lit, sort_array

from starhouse.operators.frames import join_null_safe, union_all, with_group_aggregates
from starhouse.sources.scratch import materialize

HOT_ELEMENT_THRESHOLD = 64

_PAIR_COLUMNS = ["set_a", "set_b"]


def find_overlapping_sets(
    memberships: DataFrame, needed: Column, crowd: int = HOT_ELEMENT_THRESHOLD
) -> DataFrame:
    """Return the pairs of sets whose intersection meets the minimum overlap of both sets.

    Args:
        memberships: Distinct (set, element) rows, in that column order. This DataFrame is read
            several times, so materialise it first.
        needed: A set's minimum overlap, as an expression over its ``size``. Must be at least 1.
        crowd: Elements that appear in more than this many sets are treated as hot.

    Returns:
        A DataFrame with columns ``set_a`` (the smaller id), ``set_b``, ``shared``, ``size_a`` and ``size_b``.
    """
    set_stats, pairs, hot_rows = _generate_candidates(memberships, needed, crowd)
    if hot_rows is not None:
        tiled_matches = _pairs_in_tiles(
            hot_rows.join(set_stats.filter("crowded >= needed"), "set", "left_semi"),
            crowd,
        )
        lookup_matches = _shared_hot_elements(
            pairs.filter("crowded_a < needed_a OR crowded_b < needed_b"), hot_rows
        )
        pairs = _sum_overlap_counts([pairs, tiled_matches, lookup_matches], set_stats)
    return pairs.filter("shared >= greatest(needed_a, needed_b)").select(
        *_PAIR_COLUMNS, "shared", "size_a", "size_b"
    )


def find_jaccard_edges(
    memberships: DataFrame, inverse_threshold: int, crowd: int = HOT_ELEMENT_THRESHOLD
) -> DataFrame:
    """Return enough edges (``set_a``, ``set_b``) to connect sets with Jaccard similarity >= ``1 / inverse_threshold``.

    Whether two sets match on hot elements alone depends only on those elements and the set sizes, so sets
    that agree in both are grouped and only one representative is compared. If it matches any set, including
    one in its own group, so does the rest of the group. One edge from each member to the representative
    then replaces all of those pairs.
    """
    is_similar = f"shared * {inverse_threshold + 1} >= size_a + size_b"
    set_stats, pairs, hot_rows = _generate_candidates(
        memberships, ceil(col("size") / inverse_threshold), crowd
    )
    if hot_rows is None:
        return pairs.filter(is_similar).select(_PAIR_COLUMNS)

    digests = [
        expr(f"bit_xor(xxhash64({seed}, element)) AS digest_{seed}") for seed in (0, 1)
    ]
    hot_sets = materialize(
        hot_rows.groupBy("set")
        .agg(*digests)
        .join(set_stats.filter("crowded >= needed"), "set")
    )
    grouped = materialize(
        with_group_aggregates(
            hot_sets, ["size", "digest_0", "digest_1"], F.min("set").alias("model")
        )
    )
    representatives = grouped.filter("set = model")
    inter_group = _sum_overlap_counts(
        [_pairs_in_tiles(hot_rows.join(representatives, "set", "left_semi"), crowd)],
        set_stats,
    )
    intra_group = representatives.selectExpr(
        "set AS set_a",
        "set AS set_b",
        "crowded AS shared",
        "size AS size_a",
        "size AS size_b",
    )
    group_edges = materialize(
        union_all([inter_group, intra_group]).filter(is_similar).select(_PAIR_COLUMNS)
    )
    members = grouped.join(
        group_edges.selectExpr("explode(array(set_a, set_b)) AS model"),
        "model",
        "left_semi",
    )
    verified = _sum_overlap_counts(
        [pairs, _shared_hot_elements(pairs, hot_rows)], set_stats
    ).filter(is_similar)
    return (
        verified.select(_PAIR_COLUMNS)
        .union(group_edges)
        .union(members.filter("set <> model").select("set", "model"))
    )


def _generate_candidates(
    memberships: DataFrame, needed: Column, crowd: int
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Return per-set statistics, candidate pairs sharing cold elements, and hot element memberships (or None)."""
    memberships = memberships.toDF("set", "element")
    hot_elements = materialize(
        memberships.groupBy("element").count().filter(f"count > {crowd}")
    )
    flagged = join_null_safe(
        memberships,
        hot_elements.selectExpr("element", "true AS is_crowded"),
        ["element"],
        "left",
    )
    sizes = flagged.groupBy("set").agg(
        count("*").alias("size"), count("is_crowded").alias("crowded")
    )
    set_stats = materialize(sizes.withColumn("needed", needed))

    pairs = _join_set_stats(
        _pairs_within_elements(flagged.filter("is_crowded IS NULL")), set_stats
    )
    if hot_elements.isEmpty():
        return set_stats, pairs, None
    # Prune early: most candidates would miss the minimum overlap even if they shared all their hot elements.
    viable_pairs = pairs.filter(
        "shared + least(crowded_a, crowded_b) >= greatest(needed_a, needed_b)"
    )
    return (
        set_stats,
        materialize(viable_pairs),
        materialize(flagged.filter("is_crowded").drop("is_crowded")),
    )


def _sum_overlap_counts(counts: list[DataFrame], set_stats: DataFrame) -> DataFrame:
    return _join_set_stats(
        union_all(counts).groupBy(_PAIR_COLUMNS).agg(F.sum("shared").alias("shared")),
        set_stats,
    )


def _join_set_stats(pairs: DataFrame, set_stats: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            set_stats.toDF(*(f"{name}_{side}" for name in set_stats.columns)),
            f"set_{side}",
        )
    return pairs


def _pairs_within_elements(cold_rows: DataFrame) -> DataFrame:
    """Count the shared elements of each pair. Pairs are partially aggregated, so only their counts are shuffled."""
    inverted_index = cold_rows.groupBy("element").agg(
        sort_array(collect_list("set")).alias("sets")
    )
    exploded = inverted_index.selectExpr("sets", "posexplode(sets) AS (place, set_a)")
    pairs = exploded.selectExpr(
        "set_a", "explode(slice(sets, place + 2, array_size(sets))) AS set_b"
    )
    return pairs.groupBy(_PAIR_COLUMNS).agg(count("*").alias("shared"))


def _shared_hot_elements(pairs: DataFrame, hot_rows: DataFrame) -> DataFrame:
    """Return one row per pair and shared hot element, probing from the set with fewer hot elements."""
    probes = pairs.selectExpr(
        *_PAIR_COLUMNS,
        "IF(crowded_a < crowded_b, set_a, set_b) AS set",
        "IF(crowded_a < crowded_b, set_b, set_a) AS other",
    )
    other_hot_rows = hot_rows.withColumnRenamed("set", "other")
    matches = probes.join(hot_rows, "set").join(
        other_hot_rows, ["other", "element"], "left_semi"
    )
    return matches.selectExpr(*_PAIR_COLUMNS, "1 AS shared")


def _pairs_in_tiles(memberships: DataFrame, crowd: int) -> DataFrame:
    """Pair each element's sets by hashing them into buckets of about ``crowd`` sets, with one join key per bucket pair."""
    buckets = (
        with_group_aggregates(
            memberships, ["element"], ceil(count("*") / crowd).alias("bands")
        )
        .groupBy("element", "bands", expr("pmod(xxhash64(set), bands) AS band"))
        .agg(collect_list("set").alias("sets"))
        .selectExpr("element", "band", "explode(sequence(0, bands - 1))", "sets")
    )
    tiles = buckets.toDF("element", "row", "column", "sets_a").join(
        buckets.toDF("element", "column", "row", "sets_b"), ["element", "row", "column"]
    )
    pairs = tiles.selectExpr("explode(sets_a) AS set_a", "sets_b").selectExpr(
        "set_a", "explode(sets_b) AS set_b"
    )
    return pairs.filter("set_a < set_b").withColumn("shared", lit(1))
