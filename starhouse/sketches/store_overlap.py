"""Estimate customer overlap between stores from a fixed-size hash sketch of each store's customers.

Each member ID is hashed to a value between 0 and 1 that is the same across stores. A store's sketch
holds roughly the ``SKETCH_SIZE`` customers with the lowest hashes, and is exact for smaller stores.
The larger store of a pair has the lower hash threshold, so any member of its sketch who also visits
the smaller store is in both sketches. The fraction of such members estimates the shared fraction of
all the larger store's customers, with a standard error of at most 1.6 percentage points.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, shiftrightunsigned, xxhash64

from starhouse.mining.trade_areas import store_customers
from starhouse.model.star import StarSchema
from starhouse.operators.overlaps import find_overlapping_sets
from starhouse.sources.scratch import materialize

SKETCH_SIZE = 1024


def similar_stores(
    star: StarSchema, min_overlap: float = 0.15, sketch_size: int = SKETCH_SIZE
) -> DataFrame:
    """Return store pairs whose customer sets have an estimated Jaccard similarity of at least ``min_overlap``."""
    customers = store_customers(star)
    customer_counts = materialize(
        customers.groupBy("store_id").agg(count("*").alias("customers"))
    )
    normalized_hash = shiftrightunsigned(xxhash64("member_id"), 11) / 2**53
    sketches = customers.join(customer_counts, "store_id").filter(
        normalized_hash * col("customers") < sketch_size
    )
    candidate_pairs = find_overlapping_sets(
        materialize(sketches.select("store_id", "member_id")),
        needed=ceil(col("size") * min_overlap / 2),
    )
    intersection_size_sql = """least(
        shared * IF(customers_a >= customers_b, customers_a / size_a, customers_b / size_b), customers_a, customers_b
    )"""
    return (
        candidate_pairs.withColumnsRenamed({"set_a": "store_a", "set_b": "store_b"})
        .join(customer_counts.toDF("store_a", "customers_a"), "store_a")
        .join(customer_counts.toDF("store_b", "customers_b"), "store_b")
        .withColumn("common", expr(intersection_size_sql))
        .withColumn(
            "overlap_estimate", expr("common / (customers_a + customers_b - common)")
        )
        .filter(col("overlap_estimate") >= min_overlap)
        .select("store_a", "store_b", "customers_a", "customers_b", "overlap_estimate")
    )
