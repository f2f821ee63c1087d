"""Fingerprint documents by embedding edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016).

A random walk over a text emits its current character at every tick. Whether it then advances is decided by
a random bit that depends only on the tick and that character, and is the same for all texts. After an
insertion or deletion, the walks over two texts diverge until they resynchronize, and then emit identical
output. A fingerprint samples the output of several such walks, and LSH bands of those samples generate the
candidates whose edit distance is then verified (Zhang and Zhang, 2017).

Walks rarely resynchronize after dozens of edits, and a long text may have thousands of edits.
Candidates therefore also come from bands of MinHash samples, which depend on the edit rate, not the edit count.
"""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    row_number,
    substring,
    unhex,
    when,
    xxhash64,
)

from starhouse.llm.documents import text_or_empty
from starhouse.llm.edit_distance import CHARS_PER_EDIT, is_near_duplicate
from starhouse.llm.edit_groups import find_candidate_clusters, find_verified_components
from starhouse.llm.steps import stored_steps
from starhouse.llm.workers import code_points, splitmix64, ship_library, slice_by_bytes
from starhouse.operators.lookup import (
    broadcast_if_small,
    lookup_join,
    estimate_table_bytes,
)
from starhouse.sources.scratch import materialize

# A fingerprint has one byte for each sample of each walk.
WALKS = 8
SAMPLES = 16
BAND_SAMPLES = 8

# Near duplicates share at least 3/7 of their shingles, so they collide in some band with probability above 98%.
SHINGLE_BANDS = 128
BAND_SHINGLES = 4

_PERIOD = 1 << 16
_TILE_CHARS = 256
_BATCH_BYTES = 8 << 20
_SHINGLE_CHARS = 8
_LENGTH_CLASS_RATIO = 1.25
_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def add_fingerprints(
    documents: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add or replace the binary column ``output_col`` with the fingerprint of each full text, without a shuffle.

    The fingerprint depends only on the text, and is all zeros for a null or empty text.
    """
    ship_library(documents.sparkSession)

    @arrow_udf("binary")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        batches = (
            compute_fingerprints(texts[span].to_pylist())
            for span in slice_by_bytes(texts, _BATCH_BYTES)
        )
        return pa.array(
            [samples.tobytes() for batch in batches for samples in batch], pa.binary()
        )

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for each use of its result.
    return documents.withColumn(
        output_col, fingerprint_udf.asNondeterministic()(text_or_empty(text_col))
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint samples, which estimates the Hamming similarity of the full walks."""

    @arrow_udf("double")
    def similarity_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        samples = [
            np.frombuffer(b"".join(batch.to_pylist()), np.uint8)
            for batch in (left_batch, right_batch)
        ]
        return pa.array(np.equal(*samples).reshape(-1, WALKS * SAMPLES).mean(axis=1))

    return similarity_udf(left, right)


def bands(fingerprint: Column | str) -> Column:
    """Hash a fingerprint into LSH buckets, using overlapping bands of samples that each come from a single walk."""
    starts = [
        walk * SAMPLES + offset + 1
        for walk in range(WALKS)
        for offset in range(0, SAMPLES - BAND_SAMPLES + 1, BAND_SAMPLES // 2)
    ]
    return array(
        [
            xxhash64(lit(start), substring(fingerprint, start, BAND_SAMPLES))
            for start in starts
        ]
    )


def shingle_signature(text: Column) -> Column:
    """Compute the MinHash signature of a non-null text, as a struct of LSH ``buckets`` and a ``sketch``.

    The probability that near duplicates share a bucket is independent of length. The sketch has one byte per sample.
    """

    @arrow_udf("struct<buckets: array<long>, sketch: binary>")
    def signature_udf(texts: pa.Array) -> pa.Array:
        buckets, sketches = [], []
        for value in texts:
            minhashes = _sampled_shingles(content := value.as_py())
            buckets.append(shingle_buckets(len(content), minhashes))
            sketches.append(minhashes.astype(np.uint8).tobytes())
        fields = pa.array(buckets, pa.list_(pa.int64())), pa.array(
            sketches, pa.binary()
        )
        return pa.StructArray.from_arrays(fields, ["buckets", "sketch"])

    return signature_udf.asNondeterministic()(text)


def within_edit_distance(left: Column, right: Column) -> Column:
    """Check whether two texts are near duplicates by exact edit distance; false if either is null."""

    @arrow_udf("boolean")
    def near_duplicate_udf(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = (
            (left_text.as_py(), right_text.as_py())
            for left_text, right_text in zip(left_batch, right_batch)
        )
        return pa.array(
            [None not in pair and is_near_duplicate(*pair) for pair in pairs],
            pa.bool_(),
        )

    # Prefilter on length to avoid sending texts that cannot match to Python.
    lengths = F.length(left).cast("long"), F.length(right).cast("long")
    has_similar_length = F.abs(lengths[0] - lengths[1]) * CHARS_PER_EDIT <= least(
        *lengths
    )
    return near_duplicate_udf(
        when(has_similar_length, left), when(has_similar_length, right)
    )


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the smallest id in its connected component of near duplicates.

    Every edge is verified, and identical texts (null counts as empty) are always connected. Other near duplicates
    are found if they share an LSH band, which is more likely with fewer edits. Rows with a null id are connected
    too, but ``component_id`` is null only if every id in the component is null. Other input columns are ignored.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    texts = texts.withColumn("digest", unhex(md5("text")))
    rows = add_fingerprints(texts).withColumn(
        "signature", shingle_signature(col("text"))
    )
    rows = rows.select(
        "doc_id",
        "digest",
        "fingerprint",
        "signature.*",
        F.length("text").alias("length"),
    )
    rows = materialize(rows.withColumn("node", monotonically_increasing_id()))
    with stored_steps(documents.sparkSession) as store:
        distinct = store(
            rows.groupBy("digest").agg(
                F.min("doc_id").alias("first"), F.min("node").alias("node")
            )
        )
        deduped = rows.join(
            broadcast_if_small(distinct.select("node")), "node", "left_semi"
        )
        clusters = find_candidate_clusters(
            deduped.select(
                "node", concat(bands("fingerprint"), "buckets").alias("buckets")
            ),
            store,
        )
        nodes = broadcast_if_small(clusters.filter("centre = home").select("node"))
        sketches = store(
            rows.join(nodes, "node", "left_semi").select(
                "digest", "node", "length", "sketch"
            )
        )
        candidate_keys = sketches.select("digest", "node")
        candidates = texts.join(broadcast_if_small(candidate_keys), "digest")
        candidates = candidates.withColumn(
            "copy", row_number().over(Window.partitionBy("node").orderBy("doc_id"))
        )
        candidates = store(candidates.filter("copy = 1").select("node", "text"))
        components = find_verified_components(
            clusters, sketches.drop("digest"), candidates, store
        )

        roots = distinct.join(components, "node", "left").selectExpr(
            "digest", "first", "coalesce(root, node) AS root"
        )
        roots = store(roots)
        min_ids = roots.groupBy("root").agg(F.min("first").alias("component_id"))
        labels = materialize(
            lookup_join(
                roots, min_ids, ["root"], "digest", estimate_table_bytes(roots)
            ).drop("root", "first")
        )
    return lookup_join(
        rows, labels, ["digest"], "doc_id", estimate_table_bytes(labels)
    ).select("doc_id", "component_id")


def compute_fingerprints(texts: list[str]) -> np.ndarray:
    """Sample each text's random walks, returning a byte array of shape (texts, walks, samples)."""
    lengths = np.array([len(text) for text in texts])
    samples = np.zeros((len(texts), WALKS, SAMPLES), np.uint8)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    if not len(order):
        return samples
    lengths = lengths[order]
    tile_counts = -(-lengths // _TILE_CHARS)
    tile_offsets = np.cumsum(tile_counts) - tile_counts
    tiles = np.zeros((tile_counts.sum(), _TILE_CHARS), np.uint16)
    for row, start in zip(order.tolist(), (tile_offsets * _TILE_CHARS).tolist()):
        tiles.ravel()[start : start + len(texts[row])] = _character_keys()[
            code_points(texts[row])
        ]

    dwell_ticks = _compute_walk_ticks(tiles, tile_offsets, lengths)
    for walk in range(WALKS):
        elapsed = np.concatenate(
            [
                [0],
                np.cumsum(
                    dwell_ticks[walk].sum(axis=1, dtype=np.uint16), dtype=np.int64
                ),
            ]
        )
        start_ticks = elapsed[tile_offsets]
        ticks = (
            start_ticks[:, None]
            + _sampled_ticks(walk, elapsed[tile_offsets + tile_counts] - start_ticks)
        ).ravel()
        tile_idx = np.searchsorted(elapsed, ticks, side="right") - 1
        pos = _positions_at_ticks(
            dwell_ticks[walk].cumsum(axis=1, dtype=np.uint16),
            tile_idx,
            ticks - elapsed[tile_idx],
        )
        samples[order, walk] = (tiles[tile_idx, pos] % 255 + 1).reshape(-1, SAMPLES)
    return samples


def shingle_buckets(length: int, minhashes: np.ndarray) -> np.ndarray:
    """Compute one LSH bucket per band by hashing its MinHash samples with the text's length bin."""
    band_ids = np.arange(SHINGLE_BANDS)
    # Bin boundaries are staggered across bands, so similar lengths fall into different bins in only a few bands.
    length_bins = (
        np.log1p(length) / np.log(_LENGTH_CLASS_RATIO) + band_ids / SHINGLE_BANDS
    ).astype(np.int64)
    buckets = splitmix64(length_bins * SHINGLE_BANDS + band_ids)
    for samples in minhashes.reshape(BAND_SHINGLES, SHINGLE_BANDS):
        buckets = buckets * _ROLLING_HASH_MULTIPLIER + samples
    return buckets.view(np.int64)


def _sampled_shingles(text: str) -> np.ndarray:
    """Compute MinHash samples that estimate the Jaccard similarity of shingles (Dahlgaard, Knudsen and Thorup, 2017).

    The text is padded and repeated shingles are numbered, so similarity also holds for short and repetitive texts.
    """
    padding = "\0" * (_SHINGLE_CHARS - 1)
    char_hashes = shingles = splitmix64(code_points(padding + text + padding))
    for length in range(1, _SHINGLE_CHARS):
        shingles = shingles[:-1] * _ROLLING_HASH_MULTIPLIER + char_hashes[length:]
    shingles.sort()
    positions = np.arange(len(shingles), dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        positions * np.append(True, shingles[1:] != shingles[:-1])
    )
    shingles += (positions - run_starts) << np.uint64(32)

    # Each pass hashes all shingles into sample bins. A bin keeps the minimum hash from the first pass that fills it.
    unset, num_passes = np.iinfo(np.uint64).max, 0
    samples = np.full(SHINGLE_BANDS * BAND_SHINGLES, unset, np.uint64)
    while samples.max() == unset:
        passes = np.arange(
            num_passes,
            num_passes + 8 * len(samples) // len(shingles) + 1,
            dtype=np.uint64,
        )[:, None]
        hashes = splitmix64(shingles + passes)
        num_passes = num_passes + len(passes)
        bins = ((hashes >> 48) * len(samples) >> 16).view(np.int64)
        np.minimum.at(
            samples, bins.ravel(), (passes << 48 | hashes & (1 << 48) - 1).ravel()
        )
    return samples


def _compute_walk_ticks(
    tiles: np.ndarray, tile_offsets: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the ticks each walk spends on each character, vectorized across texts sorted longest first."""
    dwell_ticks = np.empty((WALKS, *tiles.shape), np.uint8)
    ticks_to_move = _ticks_to_next_move()
    # All walks share one circular sequence of random bits, each starting at a different offset.
    clocks = np.repeat(
        np.arange(0, _PERIOD, _PERIOD // WALKS).astype(np.uint16)[:, None],
        len(lengths),
        axis=1,
    )
    for tile_number, start in enumerate(range(0, lengths[0], _TILE_CHARS)):
        num_active = np.count_nonzero(lengths > start)
        tile_idx = tile_offsets[:num_active] + tile_number
        clocks = clocks[:, :num_active].copy()
        tile_ticks = np.empty((_TILE_CHARS, WALKS, num_active), np.uint16)
        for keys, char_ticks in zip(tiles[tile_idx].T.copy(), tile_ticks):
            clocks += ticks_to_move.take(clocks + keys, out=char_ticks, mode="clip")
        tile_ticks *= (
            np.arange(start, start + _TILE_CHARS)[:, None] < lengths[:num_active]
        )[:, None]
        dwell_ticks[:, tile_idx] = tile_ticks.transpose(1, 2, 0)
    return dwell_ticks


def _positions_at_ticks(
    elapsed: np.ndarray, tile_idx: np.ndarray, ticks: np.ndarray
) -> np.ndarray:
    """Find a walk's position within its tile at each tick, using a binary search vectorized across tiles."""
    positions = np.zeros(len(ticks), np.int64)
    stride = _TILE_CHARS // 2
    while stride:
        positions += stride * (elapsed[tile_idx, positions + stride - 1] <= ticks)
        stride //= 2
    return positions


def _sampled_ticks(walk: int, durations: np.ndarray) -> np.ndarray:
    """Sample ticks uniformly from each duration, so that two durations share samples as often as their ratio allows.

    Uses jump consistent hashing (Lamping and Veach, 2014), which makes texts of different lengths comparable.
    """
    sample_ids = np.arange(walk * SAMPLES, (walk + 1) * SAMPLES)
    ticks = np.zeros((len(durations), SAMPLES))
    jump = np.zeros(SAMPLES)
    step = 0
    while (in_range := jump < durations[:, None]).any():
        ticks = np.where(in_range, jump, ticks)
        step = step + 1
        jump = np.floor(
            (jump + 1) / ((splitmix64(sample_ids << 16 | step) + 1.0) / 2.0**64)
        )
    return ticks.astype(np.int64)


@cache
def _character_keys() -> np.ndarray:
    """Build a lookup table from each code point to its offset into the random bit sequence."""
    return splitmix64(np.arange(0x110000)).astype(np.uint16)


@cache
def _ticks_to_next_move() -> np.ndarray:
    """Count the ticks up to and including the next move, for each position in the random bit sequence."""
    positions = np.arange(_PERIOD)
    moves = np.flatnonzero(np.tile(splitmix64(positions) >> np.uint64(63), 2))
    return (moves[np.searchsorted(moves, positions)] - positions + 1).astype(np.uint16)
