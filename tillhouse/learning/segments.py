"""User segmentation by purchase behaviour, using k-means clustering."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    struct,
)

from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import saved

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 60
CONVERGENCE_TOLERANCE = 0.01


def build_user_features(items: DataFrame) -> DataFrame:
    """Compute each user's cart count, lines per cart, mean quantity and mean discount.

    Only lines with a positive quantity count. Discounts are clamped to [0, 100], with null as 0.
    """
    discount = least(greatest("discount_percentage", lit(0)), lit(100))
    cart_count = count_distinct("cart_id")
    line_count = count("*")
    return (
        items.filter(col("quantity") > 0)
        .groupBy("user_id")
        .agg(
            cart_count.alias("carts"),
            (line_count / cart_count).alias("lines_per_cart"),
            (F.sum("quantity") / line_count).alias("mean_quantity"),
            (F.sum(discount).cast("double") / line_count).alias("mean_discount"),
        )
    )


def segment_users(items: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each user's purchase features and zero-based `segment` id."""
    users = saved(build_user_features(items))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    features = [
        log("carts"),
        log("lines_per_cart"),
        log("mean_quantity"),
        col("mean_discount"),
    ]
    train_df = users.withColumn(
        "features", array_to_vector(array(*_standardize_features(users, features)))
    )
    # Unlike the default solver, the row solver handles fewer distinct points than clusters.
    kmeans = partial(
        KMeans,
        k=num_segments,
        solver="row",
        maxIter=MAX_ITERATIONS,
        tol=CONVERGENCE_TOLERANCE,
    )
    fit_jobs = [
        partial(kmeans(seed=seed, predictionCol="segment").fit, train_df)
        for seed in SEEDS
    ]
    models = run_concurrently(items.sparkSession, *fit_jobs)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(train_df).drop("features")


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    stats = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for feature, (mean, stddev) in zip(features, stats, strict=True)
    ]
