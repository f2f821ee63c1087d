"""Helpers for fitting MLlib models deterministically."""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starhouse.concurrency import map_concurrently
from starhouse.sources.scratch import cached, materialize

# Floating-point sums vary in their last bits between runs, so results are rounded to a much coarser precision.
DECIMALS = 4

# Each task sends partial sums for all centroids on every iteration, which costs about as much as processing
# this many points. For n points, sqrt(n / _POINTS_PER_REPORT) partitions balances overhead and parallelism.
_POINTS_PER_REPORT = 1000


def with_features(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column from numeric or boolean SQL expressions, which must be non-null."""
    features_sql = ", ".join(
        f"CAST({expression} AS double)" for expression in expressions
    )
    return df.withColumn("features", array_to_vector(expr(f"array({features_sql})")))


def one_hot(expression: str, values: range) -> list[str]:
    """Return SQL expressions that one-hot encode ``expression`` over ``values``."""
    return [f"{expression} = {value}" for value in values]


def fit_kmeans(
    points: DataFrame, key: str, starts: int = 1, **kmeans_params
) -> KMeansModel | None:
    """Return the lowest-cost model of ``starts`` seeded k-means runs, or None with fewer than two distinct points.

    MLlib samples initial centroids per partition. To make the fit independent of cluster size and input
    file layout, partitioning and sort order depend only on the unique ``key`` and the row count.
    """
    points = materialize(points)
    row_count, has_distinct_points = points.selectExpr(
        "count(*)", "min(xxhash64(features)) < max(xxhash64(features))"
    ).first()
    if not has_distinct_points:
        return None
    num_partitions = ceil(sqrt(row_count / _POINTS_PER_REPORT))
    with cached(
        points.repartition(num_partitions, key).sortWithinPartitions(key)
    ) as train_df:
        models = map_concurrently(
            points.sparkSession,
            range(starts),
            lambda seed: KMeans(seed=seed, **kmeans_params).fit(train_df),
        )
    return min(
        models.values(), key=lambda model: float(f"{model.summary.trainingCost:.6e}")
    )
