"""Product recommendations based on each user's category affinity and product popularity.

The model assumes that a user picks a category, then a product within it:

    score = (owned in category * category share + PRIOR * global share) / (owned + PRIOR)

Shares are based on distinct buyers, so users with little history fall back to global popularity.

To avoid scoring every user against the full catalogue, products are ranked by popularity within
each scope (the `shelf` column): one per category, plus a global one. If a user owns n products in a
scope, their top k unowned products are among its first n + k, so these candidates give the exact
top k.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    concat,
    desc,
    explode,
    least,
    lit,
    lower,
    row_number,
    sequence,
    trim,
    when,
)

from tillhouse.operators.ordered import with_rank_and_running_total
from tillhouse.operators.rows import join_aggregate
from tillhouse.sources.scratch import saved

# Weight of the global popularity prior, expressed as a number of purchases.
PRIOR = 5
GLOBAL_SCOPE = "shop"
# Long rank ranges (e.g. for the guest account) are split into chunks of this size to limit skew.
RANKS_PER_CHUNK = 10_000


def split_last_carts(items: DataFrame) -> DataFrame:
    """Flag each user's highest-id cart as `held_out`, for users with more than one cart."""
    last_carts = (
        items.groupBy("user_id")
        .agg(F.max("cart_id").alias("cart_id"), F.min("cart_id").alias("first_cart_id"))
        .filter(col("cart_id") != col("first_cart_id"))
        .select("user_id", "cart_id", lit(True).alias("held_out"))
    )
    return items.join(last_carts, ["user_id", "cart_id"], "left").fillna(
        {"held_out": False}
    )


def recommend(items: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return each user's top `count` products among those that only other users have bought."""
    category = concat(lit("category:"), lower(trim("category"))).alias("category")
    purchases = saved(
        items.select("user_id", "product_id")
        .distinct()
        .join(products.select("product_id", category), "product_id", "left")
    )
    scoped = purchases.withColumn(
        "shelf", explode(array(lit(GLOBAL_SCOPE), "category"))
    )
    popularity = (
        scoped.dropna().groupBy("shelf", "product_id").agg(F.count("*").alias("buyers"))
    )
    sort_order = [asc("shelf"), desc("buyers"), asc("product_id")]
    rankings = saved(with_rank_and_running_total(popularity, sort_order, "buyers"))

    owned_counts = scoped.groupBy("user_id", "shelf").agg(
        F.count("category").alias("owned")
    )
    # Each purchase is counted in two scopes, so the global total is half of the grand total.
    prior_term = PRIOR * col("buyers") / (col("grand_total") / 2)
    category_term = col("owned") * col("buyers").cast("double") / col("shelf_buyers")
    weight = when(col("shelf") == GLOBAL_SCOPE, prior_term).otherwise(
        prior_term + category_term
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("weight"), "product_id")
    user_totals = owned_counts.filter(col("shelf") == GLOBAL_SCOPE)
    return (
        _generate_candidate_ranks(owned_counts, rankings, count)
        .join(rankings.drop("shelf"), "rank")
        .groupBy("user_id", "product_id")
        .agg(F.max(weight).alias("weight"))
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .withColumn("rang", row_number().over(rank_window))
        .filter(col("rang") <= count)
        .join(user_totals, "user_id")
        .withColumn("score", col("weight") / (col("owned") + PRIOR))
        .select("user_id", "rang", "product_id", "score")
    )


def _generate_candidate_ranks(
    owned_counts: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Generate the `rank` of each of the top `owned + count` products, per user and scope."""
    scope_stats = rankings.groupBy("shelf").agg(
        F.min("rank").alias("first"),
        F.max("rank").alias("last"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    last_rank = least("last", col("first") + col("owned") + count - 1)
    chunk_end = least(last_rank, col("piece") + RANKS_PER_CHUNK - 1)
    num_partitions = int(
        owned_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        join_aggregate(owned_counts, scope_stats, ["shelf"])
        .withColumn(
            "piece", explode(sequence("first", last_rank, lit(RANKS_PER_CHUNK)))
        )
        # Set the partition count explicitly, or AQE would coalesce these few rows into one task.
        .repartition(num_partitions, "user_id", "shelf", "piece")
        .withColumn("rank", explode(sequence("piece", chunk_end)))
    )
