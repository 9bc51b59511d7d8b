"""Anomaly scoring for carts, to surface data quality issues that no rule covers.

The model is one histogram per feature (Goldstein and Dengel, "Histogram-based Outlier Score",
2012). It is fitted with a single count aggregation, is robust to the outliers themselves, and
reports the top contributing feature for each score.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    map_from_arrays,
    signum,
    struct,
    try_divide,
    when,
)

from tillhouse.sources.scratch import saved
from tillhouse.tables import SilverTables

# Each feature is scaled by its unit, then assigned to bins that double in width away from zero.
FEATURE_UNITS = {
    "line_count": 1,
    "largest_quantity": 1,
    "gross_amount": 10,
    "discount_rate": 0.05,
    "price_against_catalogue": 0.25,
    "line_net_against_discount": 0.02,
    "header_net_against_lines": 0.02,
}
# Bins range from -MAX_BIN to MAX_BIN, which bounds the model size regardless of the data.
MAX_BIN = 64


def build_cart_features(silver: SilverTables) -> DataFrame:
    """Return one feature row per cart with a header or a line. Unavailable features are null."""

    def relative_error(actual: Column, expected: Column) -> Column:
        return (actual - expected).cast("double") / greatest(F.abs(expected), lit(1.0))

    price_ratio = try_divide(col("unit_price").cast("double"), col("price"))
    expected_net = col("line_total") * (
        1 - col("discount_percentage").cast("double") / 100
    )
    net = col("line_discounted_total")
    line_aggregates = (
        silver.items.join(
            silver.products.select("product_id", "price"), "product_id", "left"
        )
        .groupBy("cart_id")
        .agg(
            F.min("user_id").alias("line_user_id"),
            F.count("*").alias("line_count"),
            F.max("quantity").alias("largest_quantity"),
            F.sum("line_total").alias("lines_gross"),
            when(F.count(net) == F.count("*"), F.sum(net)).alias("lines_net"),
            F.max(F.abs(log(price_ratio))).alias("price_against_catalogue"),
            F.max(F.abs(relative_error(net, expected_net))).alias(
                "line_net_against_discount"
            ),
        )
    )
    gross = coalesce("total", "lines_gross").cast("double")
    derived_columns = {
        "user_id": coalesce("user_id", "line_user_id"),
        "line_count": coalesce("line_count", lit(0)),
        "gross_amount": gross,
        "discount_rate": 1
        - try_divide(coalesce("discounted_total", "lines_net"), gross),
        "header_net_against_lines": relative_error(
            col("discounted_total"), col("lines_net")
        ),
    }
    carts = silver.carts.join(line_aggregates, "cart_id", "full").withColumns(
        derived_columns
    )
    return carts.select("cart_id", "user_id", *FEATURE_UNITS)


def compute_anomaly_scores(silver: SilverTables) -> DataFrame:
    """Return each cart's features, `score` and top contributing feature (`main_trait`).

    Each feature contributes the log ratio of its most frequent bin's count to that of the cart's
    bin. A cart in the most frequent bin of every feature scores 0 and has a null `main_trait`.
    """
    carts = saved(build_cart_features(silver))
    bins = {
        feature: _bin_index(col(feature) / unit)
        for feature, unit in FEATURE_UNITS.items()
    }
    binned = carts.select(*(column.alias(feature) for feature, column in bins.items()))
    histograms = (
        binned.unpivot([], list(bins), "trait", "bin").dropna().groupBy("trait", "bin")
    )
    counts = histograms.count().collect()

    def score_feature(feature: str) -> Column:
        bin_counts = {
            bin_index: count for name, bin_index, count in counts if name == feature
        }
        max_count = max(bin_counts.values(), default=1)
        score_by_bin = map_from_arrays(
            lit(list(bin_counts)).cast("array<int>"),
            lit([math.log(max_count / count) for count in bin_counts.values()]).cast(
                "array<double>"
            ),
        )
        contribution = coalesce(score_by_bin[bins[feature]], lit(0.0))
        return struct(contribution.alias("surprise"), lit(feature).alias("trait"))

    score = aggregate("surprises.surprise", lit(0.0), lambda acc, x: acc + x)
    top_feature = array_max("surprises")
    return carts.withColumn("surprises", array(*map(score_feature, bins))).select(
        "cart_id",
        "user_id",
        score.alias("score"),
        when(top_feature["surprise"] > 0, top_feature["trait"]).alias("main_trait"),
        *FEATURE_UNITS,
    )


def _bin_index(scaled_value: Column) -> Column:
    magnitude = least(floor(log2(1 + F.abs(scaled_value))), lit(MAX_BIN))
    return (signum(scaled_value) * magnitude).cast("int")
