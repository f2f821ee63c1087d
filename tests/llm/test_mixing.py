import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starhouse.llm import jobs, mixing
from starhouse.operators import lookup
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_DOCUMENTS


def expected_sizes_and_targets(documents: list[tuple]) -> list[tuple]:
    sizes = [len((text or "").encode().split()) for _, text, *_ in documents]
    totals = Counter()
    for row, size in zip(documents, sizes):
        totals[row[3]] += size
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate(sorted(totals, key=lambda name: (name is None, name)))
    }
    capped = set()
    while True:
        scale = (1.5 * sum(sizes) - 2 * sum(map(totals.get, capped))) / sum(
            map(weights.get, weights.keys() - capped)
        )
        if not (
            over_cap := {
                name
                for name in weights.keys() - capped
                if weights[name] * scale > 2 * totals[name]
            }
        ):
            break
        capped |= over_cap
    targets = {
        name: min(weight * scale, 2.0 * totals[name])
        for name, weight in weights.items()
    }
    return [
        (row[0], size, totals[row[3]], targets[row[3]])
        for row, size in zip(documents, sizes)
    ]


def test_mix_approximates_source_targets_regardless_of_partitioning(
    spark, settings, monkeypatch, small_feeds, sample_documents
):
    plan = jobs.source_mix(spark, small_feeds).collect()
    assert_same_rows(
        [row[:4] for row in plan], expected_sizes_and_targets(sample_documents)
    )
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )

    settings(
        {
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    assert_same_rows(jobs.source_mix(spark, small_feeds).collect(), plan)


def test_sample_has_fixed_size_and_is_weighted_by_priority(spark):
    source_expr = "IF(id < 30000, 'hot', 'unnamed') AS source"
    documents = spark.range(40_000).selectExpr(
        "id AS doc_id", "'two words' AS text", source_expr
    )
    plan = mixing.plan_mix(
        documents, mixing.named_weights({"hot": 1}), 0.3, priority=col("doc_id") % 3 + 1
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan.filter("copies = 1").collect()
    )
    assert sample_counts.total() == 12_000
    assert [sample_counts[remainder] for remainder in range(3)] == pytest.approx(
        [2000, 4000, 6000], rel=0.06
    )


def test_sampling_rate_is_independent_of_document_length(table):
    sizes = random.Random(4).choices([3, 10, 11, 200], k=2000)
    documents = table(
        (doc_id, "word " * size, None, "only") for doc_id, size in enumerate(sizes)
    )
    rates = (
        mixing.plan_mix(documents, mixing.cyclic_weights([1]), 1.25)
        .groupBy("size")
        .avg("copies")
        .collect()
    )
    assert [rate for _, rate in rates] == pytest.approx([1.25] * 4, abs=0.06)


def test_plans_and_applies_mix_for_edge_case_documents(odd_documents):
    plan = jobs.plan_standard_mix(odd_documents)
    plan_rows = plan.collect()
    mixed_df = mixing.apply_mix(odd_documents, plan)
    assert_same_rows(
        [row[:4] for row in plan_rows], expected_sizes_and_targets(EDGE_CASE_DOCUMENTS)
    )
    assert mixed_df.columns == odd_documents.columns
    planned_copies = Counter(row.doc_id for row in plan_rows for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == planned_copies
