"""Remove exact and near-duplicate lines across a corpus with MinHash, using only DataFrame operations."""

import random
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    expr,
    floor,
    inline_outer,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from starhouse.llm.buckets import (
    Similarity,
    find_shared_buckets,
    find_verified_components,
)
from starhouse.llm.documents import (
    WHITE_SPACE,
    document_key,
    join_decisions,
    text_or_empty,
)
from starhouse.llm.shingles import to_fixed_width, shingle_at, shingle_offsets
from starhouse.llm.steps import stored_steps
from starhouse.operators.lookup import FIELD_BYTES, broadcast_if_small
from starhouse.sources.scratch import materialize

# Shingles are split into parts by hash, and each part supplies this many bands. As in one-permutation
# hashing (Li, Owen and Zhang, 2012), each shingle then contributes to only a few of the MinHash values.
_BANDS_PER_PART = 2

_COUNT_COLUMNS = ("n_lines", "n_removed")


@dataclass(frozen=True)
class LineMatchingConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    A pair with Jaccard similarity s shares a band with probability 1 - (1 - s ** band_rows) ** bands.
    With the defaults, that is 99.8% at the threshold and 99.99% at 0.86 or above.

    Attributes:
        threshold: Minimum Jaccard similarity between the character shingle sets of two lines.
        shingle_chars: Code points per shingle. Much shorter shingles make unrelated paragraphs look similar.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    band_rows: int = 4

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and the sizes must be positive: {self}"
            )

    def similarity(self) -> Similarity:
        """Return the exact similarity check used to verify candidate pairs."""
        max_diff_ratio = (1 - self.threshold) / (1 + self.threshold)
        return Similarity(
            self.shingle_chars,
            # The epsilon prevents rounding errors from rejecting a pair exactly at the threshold.
            most_differing=lambda total_size: total_size * max_diff_ratio + 1e-6,
            most_unshared=lambda size: size - floor(size * self.threshold),
        )


def dedup_lines(
    documents: DataFrame, config: LineMatchingConfig = LineMatchingConfig()
) -> DataFrame:
    """Keep only the first line, by ``doc_id`` and then position, of each connected component of similar lines.

    Text is split on line feeds, and lines are trimmed for comparison. Exact duplicates are first dropped
    within each task, so even a line that makes up a third of the corpus gets only one MinHash signature.

    Returns:
        Every input row with its deduplicated ``text``, plus ``n_lines`` and ``n_removed``, which replace
        input columns of those names. Blank lines are always kept, and a null text stays null with no lines.
        Lines shorter than a shingle only match exactly. Null ids sort last, duplicate ids are ordered
        by text hash, and only one of a set of fully duplicated rows keeps its lines.
    """
    with stored_steps(documents.sparkSession) as store:
        lines = store(_add_minhash_buckets(_dedup_exact_lines(documents), config))
        members = find_shared_buckets(lines, store)
        candidates = store(
            lines.drop("buckets").join(
                broadcast_if_small(members.select("node")), "node", "left_semi"
            )
        )
        components = find_verified_components(
            members,
            store(_read_candidate_texts(candidates, documents)),
            config.similarity(),
            store,
        )

        clustered = components.join(candidates, "node")
        canonical = clustered.groupBy("root").agg(
            min_by("node", struct("document", "line_number")).alias("node")
        )
        duplicates = store(
            candidates.select("node").join(canonical, "node", "left_anti")
        )
        retained_lines = lines.join(broadcast_if_small(duplicates), "node", "left_anti")
        retained_lines = materialize(
            _collect_per_document(retained_lines, col("line_number"), "kept")
        )
    return _rebuild_documents(documents.drop(*_COUNT_COLUMNS), retained_lines)


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. ``btrim`` scans the whole line, so it only runs on lines that need it."""
    is_padded = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in WHITE_SPACE)
    )
    return when(is_padded, btrim(line, lit(WHITE_SPACE))).otherwise(line)


def _collect_per_document(lines: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect ``value`` into one array per ``document``.

    A document's lines are spread across tasks, so partial aggregation before the shuffle would save nothing.
    The aggregation requires a sort, which is faster with a numeric leading key than with a struct.
    """
    repartitioned = lines.select("document", value.alias(name)).repartition("document")
    return (
        repartitioned.groupBy("document.digest", "document")
        .agg(collect_list(name).alias(name))
        .drop("digest")
    )


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with a 128-bit digest in ``high`` and ``low``."""
    split = documents.select(
        document_key().alias("document"), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = split.select(
        "document", posexplode_outer("lines").alias("line_number", "line")
    )
    lines = lines.withColumn("line", _trim_line(col("line"))).filter("line <> ''")
    return lines.withColumns(
        {"high": xxhash64("line"), "low": xxhash64(lit(1), "line")}
    )


def _dedup_exact_lines(documents: DataFrame) -> DataFrame:
    """Keep each line's first occurrence. Spark plans this as a window group limit applied before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("high", "low").orderBy("document", "line_number")
    )
    return _explode_lines(documents).withColumn("place", row_number).filter("place = 1")


def _add_minhash_buckets(lines: DataFrame, config: LineMatchingConfig) -> DataFrame:
    """Assign each line a ``node`` id and LSH ``buckets``, one per band of its MinHash signature.

    Shingles exist only inside one codegen loop: the lines are already partitioned by digest, so the
    aggregation needs no shuffle. A part that receives none of a short line's shingles has null buckets.
    """
    encoded = lines.select(
        "high",
        "low",
        "document.*",
        "line_number",
        to_fixed_width(col("line")).alias("chars"),
    )
    chars = col("chars")
    num_parts = -(-config.bands // _BANDS_PER_PART)
    shingles = (
        encoded.withColumn(
            "start", explode_outer(shingle_offsets(chars, config.shingle_chars))
        )
        .withColumn("shingle", shingle_at(chars, col("start"), config.shingle_chars))
        .withColumn("part", expr(f"int(shingle & 65535) % {num_parts}"))
    )

    def hash_band(band: int) -> Column:
        part, band_in_part = divmod(band, _BANDS_PER_PART)
        masks = _permutation_masks(config)[band_in_part::_BANDS_PER_PART]
        minhashes = [
            expr(f"min(shingle ^ {mask}L) FILTER (WHERE part = {part})")
            for mask in masks
        ]
        return when(minhashes[0].isNotNull(), xxhash64(lit(band), *minhashes))

    # Take the line's location from its first shingle instead of grouping by it, to keep the per-shingle key short.
    location_aggs = [
        expr(f"max({name}) FILTER (WHERE start = 1) AS {name}")
        for name in encoded.columns[2:-1]
    ]
    buckets = array([hash_band(band) for band in range(config.bands)]).alias("buckets")
    signatures = shingles.groupBy("high", "low").agg(*location_aggs, buckets)
    document = struct(*lines.schema["document"].dataType.names).alias("document")
    return signatures.select(
        monotonically_increasing_id().alias("node"), document, "line_number", "buckets"
    )


def _permutation_masks(config: LineMatchingConfig) -> list[int]:
    """Generate XOR masks that permute the hashes, with evenly spaced high bits so they select different shingles."""
    num_masks = _BANDS_PER_PART * config.band_rows
    rng = random.Random(0)
    return [
        ((i << 64) + rng.getrandbits(64)) // num_masks - (1 << 63)
        for i in range(num_masks)
    ]


def _read_candidate_texts(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Re-read the few candidate lines from the corpus, which is cheaper than materializing every line's text."""
    line_refs = _collect_per_document(
        candidates, struct("node", "line_number"), "wanted"
    )
    line_refs = broadcast_if_small(line_refs, size=5 * FIELD_BYTES * candidates.count())
    docs = documents.select(document_key().alias("document"), "text").join(
        line_refs, "document"
    )
    docs = docs.select(
        "wanted", explode_outer(array(F.split(text_or_empty(), "\n"))).alias("lines")
    )
    lines = docs.selectExpr(
        "inline_outer(transform(wanted, w -> struct(w.node AS node, lines[w.line_number] line)))"
    )
    # Fully duplicated input rows produce the same lines more than once.
    return lines.select("node", _trim_line(col("line")).alias("text")).distinct()


def _rebuild_documents(documents: DataFrame, retained_lines: DataFrame) -> DataFrame:
    docs = join_decisions(documents, retained_lines, "left").withColumn(
        "lines", F.split("row.text", "\n")
    )
    blank_indices = array_compact(
        transform("lines", lambda line, i: when(_trim_line(line) == "", i))
    )
    retained_indices = coalesce(when(~col("is_repeat"), col("kept")), array())
    docs = docs.withColumn("kept", sort_array(concat(retained_indices, blank_indices)))
    text = array_join(transform("kept", lambda i: col("lines")[i]), "\n")
    n_lines, n_kept = (
        coalesce(array_size(name), lit(0)).cast("long") for name in ("lines", "kept")
    )
    rewritten = struct(col("row").withField("text", text), n_lines, n_lines - n_kept)
    # The generator blocks predicate pushdown, which would duplicate these expressions in a downstream filter.
    return (
        docs.select(inline_outer(array(rewritten)))
        .toDF("row", *_COUNT_COLUMNS)
        .select("row.*", *_COUNT_COLUMNS)
    )
