"""Search vectors by inner product with a permutation index (Amato and Savino, 2008).

Each vector is represented by its ranked nearest pivots and is added, with the pivot's rank, to each pivot's
posting list. A query reads only the posting lists of its own nearest pivots to compute the Spearman footrule
distance between its ranking and every vector's. The closest candidates are then reranked by exact score.

The index is sharded by a hash of the vector id, and each shard has its own inverted index, so neither hot
pivots nor duplicate vectors cause skew. Each task processes one shard and one block of queries, and
returns k rows per query.
"""

from functools import cache
from itertools import pairwise, starmap
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from starhouse.llm.workers import ship_library
from starhouse.sources.scratch import materialize

PIVOTS = 2048
NEAREST_PIVOTS = 128

SHARD_VECTORS = 8192
BLOCK_QUERIES = 512

# Initial number of candidates a shard scores per requested neighbour. The search depth doubles until it is
# several times the position of the deepest top-k result, so recall is not limited by a fixed cap.
FIRST_CANDIDATES = 8
_MARGIN = 3

_INDEX_MASK = (1 << 28) - 1
_VECTORS_PER_PRODUCT = 1024
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(embeddings: DataFrame) -> DataFrame:
    """Materialize a table of each ``vec_id`` with its ``embedding`` and its ranked nearest ``pivots``.

    The pivots are fixed random directions, so the index needs no training and supports appends.
    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Other input columns are not read.
    """
    ship_library(embeddings.sparkSession)

    @arrow_udf("array<smallint>")
    def rank_pivots(vectors: pa.Array) -> pa.Array:
        dimensions = vectors.value_lengths().to_numpy()
        pivots = np.empty((len(vectors), NEAREST_PIVOTS), np.int16)
        for dimension in np.unique(dimensions):
            row_indices = np.flatnonzero(dimensions == dimension)
            for batch_indices in np.array_split(
                row_indices, ceil(len(row_indices) / _VECTORS_PER_PRODUCT)
            ):
                pivots[batch_indices] = nearest_pivots(
                    _to_matrix(vectors.take(batch_indices))
                )
        return pa.FixedSizeListArray.from_arrays(pivots.ravel(), NEAREST_PIVOTS).cast(
            pa.list_(pa.int16())
        )

    valid_embeddings = embeddings.select(
        col("vec_id").cast("long"), "embedding"
    ).filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return materialize(valid_embeddings.withColumn("pivots", rank_pivots("embedding")))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the exact inner product in double precision, and ties resolve to the smaller id. Candidates
    are all vectors with the query's dimension and a different id; if there are at most k, all are returned.
    Duplicate index rows are separate candidates, and queries with the same id share one result list.

    Args:
        index: The result of ``build_index``.
        queries: Rows of that index, or another result of ``build_index``.
    """
    ship_library(index.sparkSession)
    queries = queries.distinct()
    num_shards = max(1, ceil(index.count() / SHARD_VECTORS))
    num_blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        df = df.withColumns(
            {
                "dimension": size("embedding"),
                bucket_col: pmod(F.hash("vec_id"), lit(num_buckets)),
            }
        )
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        return df.toDF(*df.columns).groupBy("dimension", "shard", "block")

    def search_shard(vectors: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(vectors, block, k)
            if len(vectors) and len(block)
            else _RESULT_SCHEMA.empty_table()
        )

    cogrouped = replicate_and_group(
        index, "shard", num_shards, "block", num_blocks
    ).cogroup(replicate_and_group(queries, "block", num_blocks, "shard", num_shards))
    shard_results = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def nearest_pivots(vectors: np.ndarray) -> np.ndarray:
    """Return each vector's nearest pivots by angle, nearest first."""
    distances = -(vectors @ _generate_pivots(vectors.shape[1]).T)
    nearest = np.argpartition(distances, NEAREST_PIVOTS, axis=1)[:, :NEAREST_PIVOTS]
    return np.take_along_axis(
        nearest, np.take_along_axis(distances, nearest, axis=1).argsort(axis=1), axis=1
    )


class InvertedIndex:
    """Posting lists mapping each pivot to the vectors that have it among their nearest, with its rank in each."""

    def __init__(self, pivots: np.ndarray):
        self.size = len(pivots)
        postings = np.argsort(pivots.ravel(), kind="stable")
        self.vectors = postings // NEAREST_PIVOTS
        self.leads = (NEAREST_PIVOTS - postings % NEAREST_PIVOTS).astype(np.int16)
        self.lengths = np.bincount(pivots.ravel(), minlength=PIVOTS)
        self.files = list(
            starmap(slice, pairwise([0, *np.cumsum(self.lengths).tolist()]))
        )

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance (sum of absolute rank differences) from a query's pivot ranking.

        A pivot missing from a ranking gets rank ``NEAREST_PIVOTS``, just past the end. Starting from the distance
        between disjoint rankings, each shared pivot therefore subtracts twice the gap from its worse rank to that one.
        """
        slices = [self.files[pivot] for pivot in order.tolist()]
        query_weights = np.repeat(
            np.arange(NEAREST_PIVOTS, 0, -1, dtype=np.int16), self.lengths[order]
        )
        weights = np.minimum(
            np.concatenate([self.leads[span] for span in slices]), query_weights
        )
        overlaps = np.zeros(self.size, np.int16)
        np.add.at(
            overlaps, np.concatenate([self.vectors[span] for span in slices]), weights
        )
        return NEAREST_PIVOTS * (NEAREST_PIVOTS + 1) - 2 * overlaps


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"].combine_chunks())
    inverted_index = InvertedIndex(
        _to_matrix(shard["pivots"].combine_chunks(), np.int16)
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = _cosine_by_footrule(vectors.shape[1])

    results = []
    columns = (
        _to_matrix(queries["embedding"].combine_chunks()),
        _to_matrix(queries["pivots"].combine_chunks(), np.int16),
    )
    for query_id, query, order in zip(queries["vec_id"].to_pylist(), *columns):
        # A pivot ranking only encodes direction, so scale the estimated cosine by the vector's norm.
        candidates = _argsort_descending(
            norms * cosines.take(inverted_index.footrule(order))
        )
        top_k, scores = _rerank(
            candidates[ids[candidates] != query_id], vectors, query, k
        )
        results.append((np.full(len(top_k), query_id), ids[top_k], scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_RESULT_SCHEMA
    )


def _argsort_descending(values: np.ndarray) -> np.ndarray:
    """Return the indices of a stable descending sort. Sorting packed value-index keys is faster than ``argsort``."""
    bits = (-values).view(np.int64)
    return (
        np.sort(
            (bits ^ (bits >> 63 & (1 << 63) - 1)) & ~_INDEX_MASK
            | np.arange(len(values))
        )
        & _INDEX_MASK
    )


def _rerank(
    candidates: np.ndarray, vectors: np.ndarray, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    scores, depth = np.empty(0), FIRST_CANDIDATES * k
    while True:
        # Unlike matmul, einsum gives identical vectors identical scores regardless of their row position.
        scores = np.append(
            scores,
            np.einsum(
                "ij,j->i", vectors.take(candidates[len(scores) : depth], axis=0), query
            ),
        )
        top_with_ties = np.flatnonzero(scores >= np.sort(scores)[-k:][:1])
        top_k = top_with_ties[
            np.lexsort((candidates[top_with_ties], -scores[top_with_ties]))[:k]
        ]
        if depth >= len(candidates) or top_k.max() < depth // _MARGIN:
            return candidates[top_k], scores[top_k]
        depth *= 2


def _to_matrix(list_array: pa.ListArray, kind: type = np.float64) -> np.ndarray:
    return list_array.flatten().to_numpy().astype(kind).reshape(len(list_array), -1)


@cache
def _generate_pivots(dimension: int) -> np.ndarray:
    directions = np.random.RandomState(0).standard_normal((PIVOTS, dimension))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


@cache
def _cosine_by_footrule(
    dimension: int, pairs: int = 16, angles: int = 48
) -> np.ndarray:
    """Build a lookup table from footrule distance to cosine similarity, calibrated on random vector pairs."""
    thetas = np.linspace(0, np.pi * 2 / 3, angles)
    distances = np.zeros(angles)
    for u, v in np.random.RandomState(1).standard_normal((pairs, 2, dimension)):
        rankings = nearest_pivots(
            np.outer(np.cos(thetas), u) + np.outer(np.sin(thetas), v)
        )
        distances += InvertedIndex(rankings).footrule(rankings[0]) / pairs
    return np.interp(
        np.arange(NEAREST_PIVOTS * (NEAREST_PIVOTS + 1) + 1),
        np.sort(distances),
        np.cos(thetas),
    )
