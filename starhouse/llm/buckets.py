"""Build verified connected components of texts from locality-sensitive hashing (LSH) buckets, using DataFrames.

Similar texts in a bucket are always connected, without generating all pairs:

1. Compare each text with its bucket's centre text. This connects a near-duplicate cluster of any
   size with one comparison per member. Buckets that share a centre are then merged.
2. Compare only the texts outside their bucket's largest component (the outsiders) with members of
   other components. With few outsiders, comparisons per member are bounded. Only each text's symmetric
   difference from the centre is needed, since the centre cancels out when two texts are compared.
3. With many outsiders, as with unrelated texts from one template, candidate pairs must also share one
   of their rarest shingles. Similar texts always do (the prefix filter of Chaudhuri et al., 2006).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from starhouse.llm.shingles import all_shingles
from starhouse.llm.union_find import find_roots, update_roots
from starhouse.operators.lookup import (
    FIELD_BYTES,
    broadcast_if_small,
    lookup_join,
    estimate_table_bytes,
)
from starhouse.sources.scratch import Store

# These two settings affect only performance, never the resulting components.
FEW_OUTSIDERS = 4096
SLICE_MEMBERS = 512

# A shingle set is summarised as a bitset of 2 ** 4 64-bit words, or fewer where a text is replicated many times.
# Doubling this would make the generated pair comparison code too large for the JVM to compile.
_WORD_BITS = 4
_WORDS = [f"bits_{i}" for i in range(1 << _WORD_BITS)]
_PREFILTER_WORDS = _WORDS[:8]


@dataclass(frozen=True)
class Similarity:
    """An exact similarity criterion for two texts, based on their sets of character shingles.

    Attributes:
        shingle_chars: A shingle length at which similar texts share at least one shingle.
        most_differing: Maps the sum of the two set sizes to the maximum size of their symmetric difference.
        most_unshared: Maps one set's size to the maximum number of its shingles that a similar text can lack.
    """

    shingle_chars: int
    most_differing: Callable[[Column], Column]
    most_unshared: Callable[[Column], Column]


def find_shared_buckets(node_buckets: DataFrame, store: Store) -> DataFrame:
    """Explode each node's ``buckets`` array into (``bucket``, ``node``) rows, dropping singleton buckets."""
    members = node_buckets.select(explode("buckets").alias("bucket"), "node").filter(
        "bucket IS NOT NULL"
    )
    shared_buckets = store(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return store(
        lookup_join(
            members,
            shared_buckets,
            ["bucket"],
            "node",
            estimate_table_bytes(shared_buckets),
        )
    )


def find_verified_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Return each text's ``node`` and component ``root``, transitively connecting similar texts that share a bucket.

    Args:
        members: The result of ``find_shared_buckets``.
        texts: A materialized table with the ``text`` of each ``node`` in ``members``.
    """
    # Upper bound on the size of the tables below that hold a few numeric fields per node.
    size_bytes = 4 * FIELD_BYTES * texts.count()
    differences = store(
        _shingle_differences(
            store(_pairs_with_centres(members)), texts, similarity, size_bytes
        )
    )
    centre_matches = differences.filter(
        F.size("difference")
        <= similarity.most_differing(col("size") + col("centre_size"))
    )
    roots = find_roots(centre_matches.select("node", "centre"), store)
    roots = store(
        update_roots(texts.selectExpr("node", "node AS root"), roots, size_bytes)
    )

    unresolved = _unresolved_bucket_members(
        differences.selectExpr("centre AS bucket", "node").join(roots, "node"),
        size_bytes,
        store,
    )
    max_outsiders = unresolved.agg(F.max("outsiders")).first()[0]
    if max_outsiders is None:
        return roots
    unresolved = _with_verification_columns(unresolved, differences, store)
    candidate_pairs = _pairs_with_outsiders(
        unresolved.filter(col("outsiders") <= FEW_OUTSIDERS)
    )
    if max_outsiders > FEW_OUTSIDERS:
        large_bucket_members = unresolved.filter(col("outsiders") > FEW_OUTSIDERS)
        candidate_pairs = candidate_pairs.unionByName(
            _pairs_by_rare_shingles(large_bucket_members, texts, similarity, store)
        )
    root_edges = candidate_pairs.filter(_is_similar_pair(similarity)).select(
        "root_a", "root_b"
    )
    return update_roots(roots, find_roots(root_edges, store), size_bytes)


def _pairs_with_centres(members: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the member in the most shared buckets, usually the original text."""
    node_window = Window.partitionBy("node")
    rank = shiftleft(count("*").over(node_window), 52) + shiftrightunsigned(
        bit_xor("bucket").over(node_window), 12
    )
    # Break ties between members with identical buckets deterministically, so each bucket picks the same centre.
    rank = rank.bitwiseXOR(shiftrightunsigned(xxhash64("node"), 44))
    centres = (
        members.withColumn("rank", rank)
        .groupBy("bucket")
        .agg(max_by("node", "rank").alias("centre"))
    )
    # Each bucket has at least two members, which bounds the size of the centres table.
    pairs = lookup_join(
        members, centres, ["bucket"], "node", FIELD_BYTES * members.count()
    ).filter("node <> centre")
    return pairs.select("node", "centre").distinct()


def _shingle_differences(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity, size: int
) -> DataFrame:
    """Compute the shingle set sizes and symmetric difference for each text and its centre.

    A centre is shingled once per slice of its members, and only after its text has been shuffled.
    """
    shingles = all_shingles(col("text"), similarity.shingle_chars)
    slice_counts = pairs.groupBy("centre").agg(
        ceil(count("*") / SLICE_MEMBERS).alias("slices")
    )
    centres = slice_counts.join(texts.withColumnRenamed("node", "centre"), "centre")
    centres = centres.selectExpr(
        "centre", "explode(sequence(0, slices - 1)) AS slice", "text"
    )
    centres = (
        centres.repartition("centre", "slice")
        .withColumn("central", array_distinct(shingles))
        .drop("text")
    )
    # A text has no more centres than buckets, so no node is a hot key.
    members = lookup_join(pairs, slice_counts, ["centre"], "node", size).join(
        texts, "node"
    )
    members = members.withColumn("slice", pmod(xxhash64("node"), "slices"))
    shingle_sets = (
        centres.hint("merge")
        .join(members, ["centre", "slice"])
        .withColumn("own", shingles)
    )
    differences = shingle_sets.withColumns(
        {
            "extra": array_except("own", "central"),
            "lacking": array_except("central", "own"),
        }
    )
    size_exprs = (
        "size(central) + size(extra) - size(lacking) AS size",
        "size(central) AS centre_size",
    )
    return differences.selectExpr(
        "node", "centre", *size_exprs, "concat(extra, lacking) AS difference"
    )


def _with_verification_columns(
    members: DataFrame, differences: DataFrame, store: Store
) -> DataFrame:
    """Add a ``payload`` struct for pair verification: ``size``, ``difference`` and the difference's bitset words."""
    join_keys = ["node", "bucket"]
    member_diffs = differences.withColumnRenamed("centre", "bucket").join(
        broadcast_if_small(members), join_keys
    )
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    word_index = f"shiftrightunsigned(shingle, {64 - _WORD_BITS})"
    word_aggs = [
        expr(f"bit_xor(IF(word = {i}, bit, 0)) AS {name}")
        for i, name in enumerate(_WORDS)
    ]
    shingles = member_diffs.select(
        *join_keys, explode_outer("difference").alias("shingle")
    )
    bitsets = (
        shingles.selectExpr(*join_keys, f"{bit_mask} AS bit", f"{word_index} AS word")
        .groupBy(join_keys)
        .agg(*word_aggs)
    )
    enriched = member_diffs.join(
        broadcast_if_small(
            bitsets, size=len(word_aggs) * FIELD_BYTES * members.count()
        ),
        join_keys,
    )
    return store(
        enriched.select(
            *members.columns, struct("size", "difference", *_WORDS).alias("payload")
        )
    )


def _passes_bitset_filter(
    similarity: Similarity, word_fields: list[str] = _WORDS
) -> Column:
    """Cheaply reject most pairs using the bitsets' Hamming distance, a lower bound on their differing shingles.

    Bitsets are built with XOR, so shared shingles cancel out and do not mask the differing ones.
    """
    hamming_distance_sql = " + ".join(
        f"bit_count(payload_a.{word} ^ payload_b.{word})" for word in word_fields
    )
    return expr(hamming_distance_sql) <= similarity.most_differing(
        expr("payload_a.size + payload_b.size")
    )


def _is_similar_pair(similarity: Similarity) -> Column:
    differences = col("payload_a.difference"), col("payload_b.difference")
    symmetric_diff_size = sum(map(F.size, differences)) - 2 * F.size(
        array_intersect(*differences)
    )
    max_diff_size = similarity.most_differing(expr("payload_a.size + payload_b.size"))
    return _passes_bitset_filter(similarity) & (symmetric_diff_size <= max_diff_size)


def _unresolved_bucket_members(
    members: DataFrame, size: int, store: Store
) -> DataFrame:
    """Return members of buckets that still span multiple components, with the largest one's root as ``main_root``."""
    component_sizes = members.groupBy("bucket", "root").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("main_root"),
        F.sum("count").alias("members"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    return store(
        lookup_join(
            members, bucket_stats.filter("outsiders > 0"), ["bucket"], "node", size
        )
    )


def _pairs_with_outsiders(members: DataFrame) -> DataFrame:
    """Pair outsiders with bucket members from other components, salting large buckets into slices to avoid skew.

    Members flagged ``is_late`` need not be compared with each other, so they get separate slices.
    """
    num_slices = ceil(col("members") / SLICE_MEMBERS)
    member_columns = ["node", "root", "payload"]
    salt = pmod(xxhash64("node"), num_slices)
    num_replicas = num_slices
    if "is_late" in members.columns:
        late_flag = col("is_late").cast("int")
        salt = salt + late_flag * num_slices
        num_replicas = (2 - late_flag) * num_slices
    outsiders = members.filter("root <> main_root").select(
        "bucket", explode(sequence(lit(0), num_replicas - 1)), *member_columns
    )
    salted_members = members.select("bucket", salt, *member_columns, "main_root")
    pairs = outsiders.toDF("bucket", "slice", "a", "root_a", "payload_a").join(
        salted_members.toDF("bucket", "slice", "b", "root_b", "payload_b", "main_root"),
        ["bucket", "slice"],
    )
    return pairs.filter("root_b = main_root OR root_a < root_b").drop(
        "bucket", "slice", "main_root"
    )


def _pairs_by_rare_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity, store: Store
) -> DataFrame:
    """Generate candidate pairs by prefix filtering: run ``_pairs_with_outsiders`` on one sub-bucket per rare shingle."""
    member_texts = texts.join(members, "node", "left_semi")
    member_texts = member_texts.withColumn(
        "set", array_distinct(all_shingles(col("text"), similarity.shingle_chars))
    )
    shingles = store(
        member_texts.selectExpr(
            "node", "size(set) AS size", "explode_outer(set) AS shingle"
        )
    )
    shingles_with_counts = lookup_join(
        shingles, shingles.groupBy("shingle").count(), ["shingle"], "node"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("node").orderBy("count", "shingle")
    )
    prefixes = shingles_with_counts.withColumn("place", rarity_rank).filter(
        col("place") <= similarity.most_unshared(col("size")) + 1
    )
    # All shingles before a pair's first shared one differ, so in one text at most half the allowed differences precede it.
    prefixes = prefixes.withColumn(
        "is_late", 2 * (col("place") - 1) > similarity.most_differing(2 * col("size"))
    )
    postings = members.join(prefixes.filter("count > 1"), "node")
    word_fields = [f"payload.{word}" for word in _WORDS]
    stride = len(_PREFILTER_WORDS)
    folded_words = [
        f"{' ^ '.join(word_fields[i::stride])} AS {name}"
        for i, name in enumerate(_PREFILTER_WORDS)
    ]
    payload_sql = (
        f"struct(bucket AS centre, payload.size, {', '.join(folded_words)}) AS payload"
    )
    postings = store(
        postings.selectExpr(
            payload_sql,
            "xxhash64(bucket, shingle) AS bucket",
            "node",
            "root",
            "is_late",
        )
    )

    pairs = _pairs_with_outsiders(
        _unresolved_bucket_members(postings, estimate_table_bytes(postings), store)
    )
    pairs = pairs.filter(_passes_bitset_filter(similarity, _PREFILTER_WORDS))
    pairs = store(
        pairs.groupBy("a", "b", "root_a", "root_b").agg(
            F.min("payload_a.centre").alias("centre")
        )
    )
    payloads = members.select("node", "bucket", "payload")
    for side, other_side in ("a", "b"), ("b", "a"):
        pairs = lookup_join(
            pairs,
            payloads.toDF(side, "centre", f"payload_{side}"),
            [side, "centre"],
            other_side,
        )
    return pairs.drop("centre")
