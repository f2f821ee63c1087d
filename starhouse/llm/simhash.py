"""Find near-duplicate documents with SimHash, using an anchor-point similarity join on the fingerprints.

Anchors are codewords of the perfect Hamming code of length 31, which has covering radius 1. A code over all
64 bits would replicate each fingerprint thousands of times, so each half is covered separately: two
fingerprints within Hamming distance d are within d // 2 on at least one half. Both are within half that
threshold of their midpoint, which is within the covering radius of an anchor (Afrati et al., 2014). Each
fingerprint is therefore replicated to every anchor within the sum of those two distances (at most 32 of
2**27 anchors for d = 4) and compared only with fingerprints that share an anchor. No matching pair is missed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    from_json,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    transform,
    xxhash64,
)

from starhouse.llm.documents import document_key, join_decisions, text_or_empty
from starhouse.llm.steps import stored_steps
from starhouse.llm.union_find import find_roots
from starhouse.llm.workers import ship_library
from starhouse.operators.lookup import FIELD_BYTES, lookup_join, estimate_table_bytes
from starhouse.sources.scratch import Store, materialize

HASH_SEED = 42

_CHECK_BITS = 5
_CODE_LENGTH = (1 << _CHECK_BITS) - 1
_COVERING_RADIUS = 1

# Skewed anchors are split into slices of about this many fingerprints; each pair of slices is compared in one task.
SLICE_FINGERPRINTS = 2048
_SHINGLES_PER_CHUNK = 1 << 15


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest
    id in the connected component. Fingerprints are deduplicated before comparison. Null or blank text has
    fingerprint 0, which matches like any other. Rows with a null id are matched too, but ``component_id``
    is null only if every id in the component is null. Other input columns are not read.
    """
    return _assign_components(documents, shingle_words, max_distance).selectExpr(
        "document.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per ``near_duplicates`` component: the one with the smallest id."""
    keys_to_keep = (
        _assign_components(documents, shingle_words, max_distance)
        .filter("document = first")
        .select("document")
    )
    return (
        join_decisions(documents, keys_to_keep, "left_semi")
        .filter("NOT is_repeat")
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in over half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8")[0])


def fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, store: Store
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints that give the same components as all matching pairs."""
    replicas = fingerprints.select(
        "fingerprint",
        explode(_anchors(col("fingerprint"), max_distance)).alias("anchor"),
    )
    shared_anchors = replicas.groupBy("anchor").count().filter("count > 1")
    shared_anchors = store(
        shared_anchors.select(
            "anchor", ceil(col("count") / SLICE_FINGERPRINTS).alias("slices")
        )
    )
    replicas = lookup_join(
        replicas,
        shared_anchors,
        ["anchor"],
        "fingerprint",
        estimate_table_bytes(shared_anchors),
    )

    slice_id = pmod(xxhash64("fingerprint"), col("slices"))
    replicas = replicas.withColumn(
        "other", explode(sequence(lit(0), col("slices") - 1))
    )
    buckets = replicas.groupBy(
        "anchor", least(slice_id, "other"), greatest(slice_id, "other")
    )
    buckets = buckets.agg(collect_list("fingerprint").alias("fingerprints")).select(
        "fingerprints"
    )
    return buckets.mapInArrow(
        partial(_emit_spanning_edges, max_distance), "a long, b long"
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, its ``fingerprint`` and the smallest key in its component (``first``)."""
    spark = documents.sparkSession
    ship_library(spark)

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    hashed_docs = documents.select(
        document_key().alias("document"),
        fingerprint_udf(text_or_empty().cast("binary")),
    )
    hashed_docs = materialize(hashed_docs.toDF("document", "fingerprint"))
    with stored_steps(spark) as store:
        distinct_hashes = store(
            hashed_docs.groupBy("fingerprint").agg(F.min("document").alias("first"))
        )
        roots = find_roots(
            fingerprint_edges(distinct_hashes, max_distance, store), store
        ).toDF("fingerprint", "root")
        matched = distinct_hashes.join(roots, "fingerprint")
        min_keys = matched.groupBy("root").agg(F.min("first").alias("first"))
        matched = lookup_join(
            roots, min_keys, ["root"], "fingerprint", 5 * FIELD_BYTES * roots.count()
        ).drop("root")
        components = materialize(
            distinct_hashes.join(roots, "fingerprint", "left_anti").unionByName(matched)
        )
    return lookup_join(
        hashed_docs,
        components,
        ["fingerprint"],
        "document",
        5 * FIELD_BYTES * components.count(),
    )


def _anchors(fingerprints: Column, max_distance: int) -> Column:
    """Return the anchors of both fingerprint halves by XORing each half with bit masks that share its syndrome."""
    radius = _COVERING_RADIUS + -(-(max_distance // 2) // 2)
    masks = [[] for _ in range(1 << _CHECK_BITS)]
    for num_flips in range(radius + 1):
        for positions in combinations(range(_CODE_LENGTH), num_flips):
            masks[reduce(xor, (pos + 1 for pos in positions), 0)].append(
                sum(1 << pos for pos in positions)
            )
    masks_by_syndrome = from_json(lit(str(masks)), "array<array<long>>")

    def get_half_anchors(side: int) -> Column:
        half = shiftright(fingerprints, 32 * side).bitwiseAND((1 << _CODE_LENGTH) - 1)
        syndrome = lit(0)
        for check_bit in range(_CHECK_BITS):
            parity_mask = sum(
                1 << pos for pos in range(_CODE_LENGTH) if pos + 1 >> check_bit & 1
            )
            syndrome += shiftleft(
                bit_count(half.bitwiseAND(parity_mask)) % 2, check_bit
            )
        return transform(
            masks_by_syndrome[syndrome],
            lambda mask: half.bitwiseXOR(mask) + (side << _CODE_LENGTH),
        )

    return concat(get_half_anchors(0), get_half_anchors(1))


def _emit_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs in each bucket and yield a spanning forest per batch: at most one edge per fingerprint."""
    for batch in batches:
        values = batch["fingerprints"].flatten().to_numpy()
        sizes = batch["fingerprints"].value_lengths().to_numpy()
        distinct_hashes, node_ids = np.unique(values, return_inverse=True)
        roots = np.arange(len(distinct_hashes))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        left = np.arange(len(values))
        offset = 1
        pending_pairs = []
        num_pending = 0
        while len(left):
            left = left[left + offset < bucket_ends[left]]
            matches = left[
                np.bitwise_count((values[left] ^ values[left + offset]).view(np.uint64))
                <= max_distance
            ]
            pending_pairs.append(node_ids[np.stack([matches, matches + offset])])
            offset = offset + 1
            num_pending = num_pending + len(matches)
            if num_pending >= len(roots) or not len(left):
                roots = _union_pairs(roots, np.hstack(pending_pairs))
                pending_pairs = []
                num_pending = 0
        is_non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {
                "a": distinct_hashes[is_non_root],
                "b": distinct_hashes[roots[is_non_root]],
            }
        )


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
