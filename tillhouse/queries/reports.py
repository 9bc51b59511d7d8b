"""Business reports on the silver layer: sales, assortment, users, baskets and approximate metrics."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import assortment, baskets, customers, estimates, sales
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.sources.folder import TableFolder
from tillhouse.tables import BRONZE_PRODUCTS


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cart lines to products to build the denormalized sales detail that feeds gold."""
    silver = TableFolder(spark, data_dir).silver
    return sales.build_sales_detail(silver.items, silver.products)


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, net revenue and cart count for each product sold."""
    silver = TableFolder(spark, data_dir).silver
    return sales.aggregate_by_product(silver.items, silver.products)


def strict_sales_by_category(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return sales by category excluding quarantined records, alongside the excluded totals."""
    return sales.aggregate_by_category_without_rejects(
        TableFolder(spark, data_dir).silver, run
    )


def category_brand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by category and brand, with category subtotals and a grand total."""
    silver = TableFolder(spark, data_dir).silver
    return sales.rollup_by_category_and_brand(silver.items, silver.products)


def sales_by_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and trailing seven-day sales per category."""
    silver = TableFolder(spark, data_dir).silver
    return sales.aggregate_by_load_date(silver.items, silver.products)


def sales_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product tag. Tags are only available in bronze."""
    source = TableFolder(spark, data_dir)
    return sales.aggregate_by_tag(source.read(BRONZE_PRODUCTS), source.silver.items)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products in each category, with their share of category sales."""
    silver = TableFolder(spark, data_dir).silver
    return assortment.rank_top_products_per_category(silver.items, silver.products)


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue and assign each an ABC class."""
    silver = TableFolder(spark, data_dir).silver
    return assortment.classify_products_by_revenue(silver.items, silver.products)


def stock_against_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's stock coverage based on the last week's demand."""
    silver = TableFolder(spark, data_dir).silver
    return assortment.compute_stock_coverage(silver.items, silver.products)


def user_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's cart count, spend, purchase variety and top category."""
    return customers.summarize_purchases(TableFolder(spark, data_dir).silver)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least five carts."""
    return baskets.compute_pair_affinity(TableFolder(spark, data_dir).silver.items)


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four products with a minimum support of ten carts."""
    return baskets.find_frequent_itemsets(TableFolder(spark, data_dir).silver.items)


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_centrality(TableFolder(spark, data_dir).silver.items)


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs whose sets of carts largely overlap."""
    return baskets.find_similar_products(TableFolder(spark, data_dir).silver.items)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct carts and users per category from stored daily sketches."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    estimates.store_daily_reach(warehouse, source.silver.items, source.silver.products)
    return estimates.estimate_category_reach(warehouse.read(estimates.CATEGORY_REACH))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket value per category."""
    silver = TableFolder(spark, data_dir).silver
    return estimates.estimate_basket_quantiles(silver.items, silver.products)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: products and users that account for more than 0.1% of cart lines."""
    items_df = TableFolder(spark, data_dir).silver.items
    return estimates.find_heavy_hitters(items_df, ["product_id", "user_id"])
