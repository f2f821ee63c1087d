"""Recommend items that a member has not purchased and is likely to order.

Members are clustered by purchase history. Within a cluster, an item's score is its recent chain-wide
popularity times its lift in that cluster. Each cluster ranks all items, and a member gets the
top-ranked ones they have not purchased. These always fall within the first ``tried + count`` ranks,
which avoids a cross join between members and the full catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    expr,
    floor,
    lit,
    row_number,
    sequence,
    when,
)

from starhouse.model.star import StarSchema
from starhouse.operators.lookup import lookup_join
from starhouse.operators.running import number_rows
from starhouse.sources.scratch import materialize, temporary_tables

TASTE_CLUSTERS = 12
CLUSTERING_PASSES = 4
POPULARITY_HALF_LIFE_DAYS = 30

# Prior weight, in buyers, for shrinking an item's lift within a cluster towards 1.
PRIOR_BUYERS = 5

# Centroids use fixed-point integers at this scale so that sums are independent of row order.
_CENTRE_SCALE = 1 << 30

# Scores are quantised to this many steps per unit of natural log.
_SCORE_STEPS = 256

_RANKS_PER_ROW = 1024


def recommendations(star: StarSchema, cutoff: date, count: int = 5) -> DataFrame:
    """Return up to ``count`` unpurchased items, with ``rank``, per known member who bought before ``cutoff``.

    ``bought_later`` flags items the member purchased on or after ``cutoff``; it is not a model input.
    """
    orders = star.calendar_orders.join(star.members, "member_id", "left_semi")
    age_days = datediff(lit(cutoff), "order_date")
    purchases = materialize(
        star.order_lines.join(orders, "order_id")
        .groupBy("member_id", "item_name")
        .agg(F.min(when(age_days > 0, age_days)).alias("age"))
    )
    past_purchases = purchases.filter("age IS NOT NULL")
    member_clusters = _cluster_members(past_purchases)
    rankings = materialize(
        _rank_items_by_cluster(past_purchases.join(member_clusters, "member_id"))
    )

    candidates = _candidate_rank_ranges(member_clusters, count).join(
        rankings, ["taste", "place"]
    )
    purchase_flags = purchases.withColumn("bought", lit(True))
    unpurchased = candidates.join(
        purchase_flags, ["member_id", "item_name"], "left"
    ).filter("age IS NULL")
    ranked = unpurchased.withColumn(
        "rank", row_number().over(Window.partitionBy("member_id").orderBy("place"))
    )
    return ranked.filter(f"rank <= {count}").selectExpr(
        "member_id", "rank", "item_name", "score", "bought IS NOT NULL AS bought_later"
    )


def _cluster_members(past_purchases: DataFrame) -> DataFrame:
    """Run spherical k-means on members' exact item sets, initialised from each member's latest purchase.

    Centroids are stored as a table with one row per item, as item name cardinality is too high for dense vectors.
    """
    cluster_ids = range(TASTE_CLUSTERS)
    initial_cluster = expr(
        f"int(pmod(min(struct(age, xxhash64(item_name) AS draw)).draw, {TASTE_CLUSTERS})) AS taste"
    )
    member_clusters = past_purchases.groupBy("member_id").agg(initial_cluster)
    with temporary_tables(past_purchases.sparkSession) as store:
        for _ in range(CLUSTERING_PASSES):
            by_item = lookup_join(
                past_purchases, store(member_clusters), ["member_id"], "item_name"
            ).groupBy("item_name")
            centroids = store(
                by_item.agg(
                    *(expr(f"count_if(taste = {k}) AS buyers_{k}") for k in cluster_ids)
                )
            )
            norms = centroids.selectExpr(
                *(f"sqrt(sum(power(buyers_{k}, 2)))" for k in cluster_ids)
            ).first()
            similarities = array(
                *(
                    F.sum(floor(col(f"buyers_{k}") * (_CENTRE_SCALE / (norms[k] or 1))))
                    for k in cluster_ids
                )
            )
            by_member = lookup_join(
                past_purchases, centroids, ["item_name"], "member_id"
            ).groupBy("member_id")
            member_clusters = by_member.agg(
                F.count("*").alias("tried"), similarities.alias("closeness")
            ).selectExpr(
                "member_id",
                "tried",
                "int(array_position(closeness, array_max(closeness)) - 1) AS taste",
            )
        return materialize(member_clusters)


def _rank_items_by_cluster(past_purchases: DataFrame) -> DataFrame:
    """Compute each item's rank (``place``) and ``score`` within every cluster."""
    decayed_count = F.sum(F.pow(0.5, col("age") / POPULARITY_HALF_LIFE_DAYS))
    cluster_items = materialize(
        past_purchases.groupBy("taste", "item_name").agg(
            F.count("*").alias("buyers"), decayed_count.alias("recent")
        )
    )
    item_totals = cluster_items.groupBy("item_name").agg(
        F.sum("buyers").alias("all_buyers"), F.sum("recent").alias("popularity")
    )
    shares = cluster_items.groupBy("taste").agg(F.sum("buyers").alias("purchases"))
    shares = materialize(
        shares.withColumn(
            "share", col("purchases") / cluster_items.agg(F.sum("buyers")).scalar()
        )
    )
    lift_sql = f"(coalesce(buyers, 0) + {PRIOR_BUYERS}) / (all_buyers * share + {PRIOR_BUYERS})"
    scores = materialize(
        item_totals.withColumn(
            "taste", explode(sequence(lit(0), lit(TASTE_CLUSTERS - 1)))
        )
        .join(shares, "taste")
        .join(cluster_items, ["taste", "item_name"], "left")
        .selectExpr(
            "taste",
            "item_name",
            f"CAST(rint(ln(popularity * {lift_sql}) * {_SCORE_STEPS}) AS bigint) AS steps",
        )
    )
    # High-cardinality item names make a ranking too large for one window partition. Pack the score and
    # a tie-breaking hash into one integer sort key so that rows can be numbered in parallel.
    sort_key = expr(
        "shiftleft(-steps, 44) + shiftrightunsigned(xxhash64(item_name), 20)"
    )
    ranked = number_rows(
        scores.withColumn("position", sort_key), "place", "position", by=["taste"]
    )
    return ranked.selectExpr(
        "taste", "place", "item_name", f"exp(steps / {_SCORE_STEPS}) AS score"
    )


def _candidate_rank_ranges(member_clusters: DataFrame, count: int) -> DataFrame:
    """Generate ranks 1 to ``tried + count`` per member, in chunks so that heavy buyers do not cause skew."""
    chunk_starts = member_clusters.selectExpr(
        "*", f"explode(sequence(1, tried + {count}, {_RANKS_PER_ROW})) AS start"
    )
    rank_range_sql = (
        f"sequence(start, least(start + {_RANKS_PER_ROW - 1}, tried + {count}))"
    )
    return chunk_starts.hint("rebalance").selectExpr(
        "member_id", "taste", f"explode({rank_range_sql}) AS place"
    )
