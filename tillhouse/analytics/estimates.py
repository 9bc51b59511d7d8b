"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    spark_partition_id,
)

from tillhouse.analytics.sales import join_product_attributes
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.times import to_local_date
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import Table

# 2^14 registers give a standard error of 0.8%, using at most 16 KB per sketch.
HLL_LG_CONFIG_K = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SKETCH_GROUPS = 256

CATEGORY_REACH = Table(
    "category_reach_by_day",
    {
        "category": "string",
        "load_date": "date",
        "line_count": "bigint",
        "carts": "binary",
        "users": "binary",
    },
    key=("category", "load_date"),
)


def store_daily_reach(
    warehouse: Warehouse, items: DataFrame, products: DataFrame
) -> None:
    """Store HyperLogLog sketches of carts and users per category and UTC load date."""
    daily_sketches = (
        join_product_attributes(items, products, "category")
        .groupBy("category", to_local_date(col("transformed_at")).alias("load_date"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("cart_id", HLL_LG_CONFIG_K).alias("carts"),
            hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users"),
        )
    )
    warehouse.replace(CATEGORY_REACH, daily_sketches)


def estimate_category_reach(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into line counts and approximate distinct carts and users per category."""
    return daily_sketches.groupBy("category").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("carts")).alias("approx_carts"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_basket_quantiles(items: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of per-cart spend in each category."""
    # The sketch stores doubles, so convert to whole cents to keep the values exact.
    cents = (col("line_discounted_total") * 100).cast("bigint")
    approx_quantiles = percentile_approx(
        "cents", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = [
        (col("cents")[index].cast(MONEY_TYPE) / 100).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return (
        join_product_attributes(
            items.dropna(subset=["line_discounted_total"]), products, "category"
        )
        .groupBy("category", "cart_id")
        .agg(F.sum(cents).alias("cents"))
        .groupBy("category")
        .agg(count("*").alias("baskets"), approx_quantiles.alias("cents"))
        .select("category", "baskets", *quantile_columns)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.001
) -> DataFrame:
    """Find the values in each column that occur in more than `min_share` of rows, in a single scan.

    A frequent-items sketch with 8 / `min_share` counters overestimates by less than half of
    `min_share`, so every value above the threshold is reported and none below half of it is.

    Sketches are merged in two stages so that no single reducer receives one from every task.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(8 / min_share)
    partial_sketches = [
        expr(f"approx_top_k_accumulate(`{c}`, {max_tracked})").alias(c) for c in columns
    ]
    top_k_estimates = [
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(`{c}`, {max_tracked}), {top_k}) `{c}`"
        )
        for c in columns
    ]
    return (
        df.withColumn("group", spark_partition_id() % SKETCH_GROUPS)
        .groupBy("group")
        .agg(count("*").alias("lines"), *partial_sketches)
        .repartition(1)
        .agg(F.sum("lines").alias("total_lines"), *top_k_estimates)
        .unpivot("total_lines", list(columns), "key_column", "top")
        .select(
            "key_column",
            inline("top").alias("key_value", "approx_lines"),
            "total_lines",
        )
        .filter(col("approx_lines") > min_share * col("total_lines"))
    )
