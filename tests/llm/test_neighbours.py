from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starhouse.llm import jobs, neighbours

EMBEDDING_SCHEMA = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}


def recall(results: list, vectors: np.ndarray, query_ids: range, k: int) -> float:
    hits = 0
    for query_id in query_ids:
        scores = vectors.astype(float) @ vectors[query_id].astype(float)
        rows = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        exact_scores = sorted(scores[[row.vec_id for row in rows]], reverse=True)
        assert [row.score for row in rows] == pytest.approx(exact_scores, rel=1e-12)
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores)[:k].tolist())
        )
    return hits / len(results)


def test_embedding_search_has_high_recall(spark, small_feeds):
    embeddings = pq.read_table(Path(small_feeds, "embeddings.parquet")).sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = jobs.nearest_neighbours(spark, small_feeds)
    assert recall(results.collect(), vectors, range(0, len(vectors), 20), 20) >= 0.95


def test_recall_holds_across_shards_with_varying_norms_and_dense_cluster(
    table, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 2000)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(12)
    vectors = (rng.normal(size=(6000, 48)) * rng.lognormal(0, 0.4, (6000, 1))).astype(
        np.float32
    )
    vectors[:2000] = 3 * vectors[0] + 0.1 * vectors[:2000]
    index = neighbours.build_index(table(enumerate(vectors), EMBEDDING_SCHEMA))
    results = neighbours.search(index, index.filter("vec_id % 100 = 0"), 10).collect()
    assert recall(results, vectors, range(0, 6000, 100), 10) >= 0.95


def test_inverted_index_computes_footrule_distance():
    rankings = neighbours.nearest_pivots(np.random.default_rng(13).normal(size=(50, 8)))
    positions = np.full((50, neighbours.PIVOTS), neighbours.NEAREST_PIVOTS)
    np.put_along_axis(positions, rankings, np.arange(neighbours.NEAREST_PIVOTS), axis=1)
    assert (
        neighbours.InvertedIndex(rankings).footrule(rankings[7])
        == np.abs(positions - positions[7]).sum(axis=1)
    ).all()


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, np.nan],
        [np.inf, 1],
        [1, -np.inf],
    ]
    rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, 0]),
        (4, [-1, 0]),
        (None, [9, 9]),
        (5, [9, 9, 9]),
    ]
    index = neighbours.build_index(
        table([*rows, *enumerate(invalid_vectors, 10)], EMBEDDING_SCHEMA).selectExpr(
            "*", "1 AS pivots"
        )
    )
    results = neighbours.search(
        index, index.filter("vec_id NOT BETWEEN 2 AND 4"), 20
    ).collect()
    assert sorted(results) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)]
