"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

A source whose target exceeds its word count is first upsampled with full copies of all its documents.
The remainder is sampled with stratification by document length, using a fixed sample size per size class.
This keeps the sampled word count close to the target and preserves the source's length distribution.
Within a class, documents are ranked by their random odds divided by their inclusion odds, and those
with the smallest values are selected.
"""

from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from starhouse.llm.documents import WHITE_SPACE, document_key, text_or_empty
from starhouse.llm.steps import stored_steps
from starhouse.llm.workers import ship_library
from starhouse.operators.lookup import lookup_join, estimate_table_bytes
from starhouse.operators.running import number_rows
from starhouse.sources.scratch import Store, materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_CLASSES_PER_DOUBLING = 4
_DRAW_BITS = 52


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get weight 0."""
    weight = lit(0.0)
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ordered = sources.orderBy(asc_nulls_last("source")).withColumn(
            "place", monotonically_increasing_id()
        )
        numbered = number_rows(materialize(ordered), "number", "place")
        index = ((col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns,
            lit([float(weight) for weight in weights])[index].alias("weight"),
        )

    return add_weights


def plan_mix(
    documents: DataFrame,
    weighting: Weighting,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Deterministic for a given input and seed.

    Args:
        total_share: Word count of the mix as a multiple of the corpus word count, split across sources by weight.
        max_repeats: Cap on each target as a multiple of its source's size. Any excess goes to the other sources.
        priority: Value that inclusion probabilities are proportional to within a class. Defaults to the size.
            Documents with a null or non-positive priority are sampled last.

    Returns:
        One row per input row: ``doc_id``, ``size`` (word count, 0 for null text), ``source_size``, ``target``
        (per source), ``taken`` (words across all copies), ``copies``, ``source`` and the ``document`` key.
        Null is treated as a regular source. Documents without words are never sampled. Rows with the same
        id, text and source are sampled together. Other input columns are not read.
    """
    ship_library(documents.sparkSession)
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITE_SPACE}]+")).cast("long")
    priority_col = lit(None) if priority is None else priority
    doc_sizes = documents.select(
        document_key(), "source", word_count, priority_col.cast("double")
    )
    doc_sizes = doc_sizes.toDF("document", "source", "size", "priority")
    with stored_steps(documents.sparkSession) as store:
        # The source name can be null, so derive a non-null join key.
        source_key = coalesce(concat(lit("+"), col("source").cast("string")), lit(""))
        doc_sizes = store(doc_sizes).withColumns(
            {
                "source_key": source_key,
                "size_class": coalesce(
                    floor(log2("size") * _CLASSES_PER_DOUBLING), lit(-1)
                ),
                "priority": greatest(
                    col("size" if priority is None else "priority"), lit(1e-12)
                ),
            }
        )
        classes = store(
            doc_sizes.groupBy("source", "source_key", "size_class").agg(
                count("*").alias("members"),
                F.sum("size").alias("words"),
                F.sum("priority").alias("priorities"),
                (F.sum(col("priority") * col("size")) / F.sum("priority")).alias(
                    "drawn_size"
                ),
            )
        )
        sources = classes.groupBy("source", "source_key").agg(
            F.sum("words").alias("source_size")
        )
        targets = _compute_source_targets(
            store(weighting(sources)), total_share, max_repeats
        )
        classes = classes.drop("source").join(
            targets.select("source_key", "source_size", "target"), "source_key"
        )
        quotas = classes.withColumns(
            {"whole": lit(0).cast("long"), "sample_size": lit(0).cast("long")}
        )
        classes = store(
            quotas.groupBy("source_key").applyInPandas(
                _allocate_class_quotas, quotas.schema
            )
        )
        sampled = _sample_copies(doc_sizes, classes, seed, store)
        return materialize(
            sampled.selectExpr(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                "size * copies AS taken",
                "copies",
                "source",
                "document",
            )
        )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by emitting each row of ``documents``, unchanged, once per planned copy."""
    join_key = struct(document_key().alias("document"), col("source").alias("source"))
    keyed = documents.select(join_key.alias("key"), struct("*").alias("row"))
    copies = (
        plan.where("copies > 0")
        .groupBy(struct("document", "source").alias("key"))
        .agg(F.max("copies"))
    )
    replicated = keyed.join(copies.toDF("key", "copies"), "key").selectExpr(
        "row", "explode(sequence(1, copies))"
    )
    return replicated.select("row.*")


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = max(scale, (total_share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _allocate_class_quotas(classes: pd.DataFrame) -> pd.DataFrame:
    """Compute the number of full copies and the sample size for one source's size classes (at most 125).

    Classes are processed longest first, so that shorter documents can compensate for rounding errors.
    """
    classes = classes.sort_values("size_class", ascending=False)
    remaining_words = int(classes["source_size"].iloc[0])
    full_copies, remaining_target = divmod(
        classes["target"].iloc[0], max(remaining_words, 1)
    )
    sample_sizes = []
    for group in classes.itertuples():
        fraction = remaining_target / remaining_words if group.words else 0
        quota = (
            group.members
            if fraction >= 1
            else round(max(fraction, 0) * group.words / max(group.drawn_size, 1))
        )
        sample_sizes.append(min(quota, group.members))
        remaining_target -= min(sample_sizes[-1] * group.drawn_size, group.words)
        remaining_words -= group.words
    return classes.assign(
        whole=int(full_copies) * (classes["words"] > 0), sample_size=sample_sizes
    )


def _sample_copies(
    doc_sizes: DataFrame, classes: DataFrame, seed: int, store: Store
) -> DataFrame:
    """Add ``copies``. To avoid sorting a class of n documents, a histogram with about √n bins locates the bin
    containing the sample cutoff, and only that bin is sorted."""
    keys = ["source_key", "size_class"]
    lookup_bytes = estimate_table_bytes(classes)
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "document"), 64 - _DRAW_BITS) + 0.5
    ) / (1 << _DRAW_BITS)
    inclusion_prob = least(
        col("sample_size") * col("priority") / col("priorities"), lit(1.0)
    )
    # Map the ranking variable q = odds(uniform) / odds(inclusion_prob) to q / (1 + q), which lies between 0 and 1.
    q_num = uniform * (1 - inclusion_prob)
    q_den = inclusion_prob * (1 - uniform)
    ranked = lookup_join(doc_sizes, classes, keys, "document", lookup_bytes).withColumn(
        "rank", q_num / (q_num + q_den)
    )
    ranked = ranked.withColumn("bin", floor(col("rank") * sqrt("members")))

    bins = ranked.groupBy(*keys, "sample_size", "bin").count()
    rows_before = F.sum("count").over(Window.partitionBy(keys).orderBy("bin")) - col(
        "count"
    )
    cutoff_bins = bins.withColumn("wanted", col("sample_size") - rows_before).where(
        "wanted BETWEEN 1 AND count"
    )
    cutoff_bins = store(cutoff_bins.select(*keys, "bin", "wanted"))
    row_num = row_number().over(Window.partitionBy(keys).orderBy("rank", "document"))
    boundary = lookup_join(
        ranked, cutoff_bins, [*keys, "bin"], "document", lookup_bytes
    ).withColumn("place", row_num)
    cutoffs = boundary.where("place = wanted").select(
        *keys, struct("rank", "document").alias("last")
    )

    with_cutoffs = lookup_join(ranked, cutoffs, keys, "document", lookup_bytes, "left")
    is_sampled = coalesce(struct("rank", "document") <= col("last"), lit(False))
    return with_cutoffs.withColumn("copies", col("whole") + is_sampled.cast("long"))
