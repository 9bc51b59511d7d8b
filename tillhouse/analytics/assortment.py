"""Product ranking, ABC classification and stock coverage."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
    when,
)

from tillhouse.analytics.sales import compute_product_totals, join_product_attributes
from tillhouse.functions.numbers import MONEY_TYPE, rounded_ratio
from tillhouse.functions.times import to_microseconds
from tillhouse.operators.ordered import with_rank_and_running_total

# A product gets the first class whose threshold exceeds the revenue share of higher-ranked products.
ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}
DEMAND_WINDOW_DAYS = 7


def rank_top_products_per_category(
    items: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top products by net revenue per category, with their share of category revenue.

    The rank is the only window function, so each task can apply the per-category limit before
    the shuffle. Category totals are computed in a separate aggregation.
    """
    product_sales = join_product_attributes(
        compute_product_totals(items), products, "title", "category"
    )
    product_sales = product_sales.dropna(subset=["ca_net"])
    category_totals = product_sales.groupBy("category").agg(
        F.sum("ca_net").alias("category_net")
    )
    rank_window = Window.partitionBy("category").orderBy(desc("ca_net"), "product_id")
    category_net = col("category_net")
    share = when(
        category_net > 0, rounded_ratio(100 * col("ca_net"), category_net, 2)
    ).cast(MONEY_TYPE)
    return (
        product_sales.withColumn("rang", row_number().over(rank_window))
        .filter(col("rang") <= top_n)
        .join(category_totals, "category")
        .select(
            "category",
            "rang",
            "product_id",
            "title",
            "ca_net",
            share.alias("share_pct"),
        )
    )


def classify_products_by_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive net revenue and assign an ABC class by cumulative share."""
    product_sales = join_product_attributes(
        compute_product_totals(items), products
    ).filter(col("ca_net") > 0)
    ranked = with_rank_and_running_total(
        product_sales.select("product_id", "ca_net"),
        [desc("ca_net"), asc("product_id")],
        "ca_net",
    )
    cumulative = col("running_total").cast(MONEY_TYPE)
    total = col("grand_total").cast(MONEY_TYPE)
    preceding_total = cumulative - col("ca_net")
    classes = [
        when(preceding_total < total * threshold, name)
        for name, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        col("rank").alias("rang"),
        "ca_net",
        cumulative.alias("cumulative_net"),
        coalesce(*classes, lit("C")).alias("revenue_class"),
    )


def compute_stock_coverage(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compare each product's stock with its units sold in the 168 hours up to the latest load.

    `state` is `unknown` if stock is null or negative and `idle` if there was no demand. Otherwise
    it is `covered` if stock would last another week at the same demand, or `short` if not.
    """
    window_micros = to_microseconds(timedelta(days=DEMAND_WINDOW_DAYS))
    window_start = items.agg(
        timestamp_micros(unix_micros(F.max("transformed_at")) - window_micros)
    ).scalar()
    demand = (
        items.filter((col("transformed_at") > window_start) & (col("quantity") > 0))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("recent_units"))
    )
    stock = col("stock")
    units = col("recent_units")
    days_of_cover = rounded_ratio(
        DEMAND_WINDOW_DAYS * stock.cast("bigint"), units, 1
    ).cast("decimal(12,1)")
    state = (
        when(stock.isNull() | (stock < 0), "unknown")
        .when(units == 0, "idle")
        .when(stock < units, "short")
        .otherwise("covered")
    )
    return (
        products.select("product_id", "category", "stock")
        .join(demand, "product_id", "left")
        .fillna({"recent_units": 0})
        .withColumns({"days_of_cover": when(stock >= 0, days_of_cover), "state": state})
    )
