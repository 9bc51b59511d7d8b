"""History queries: incremental loads, product change tracking and the star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import history, incremental, star
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.sources.folder import TableFolder
from tillhouse.tables import (
    BRONZE_CARTS,
    FEED_PAYLOADS,
    SILVER_CART_ITEMS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
)


def incremental_product_load(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Load only the new or updated products from each run; return the resulting product table."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy(SILVER_PRODUCTS)
    incremental.load_updated_products(warehouse, source.read(FEED_PAYLOADS), run)
    return incremental.read_tracked_products(warehouse).select(
        "product_id",
        "title",
        "category",
        "price",
        "stock",
        "source_updated_at",
        "times_taken",
        "last_run_id",
    )


def incremental_product_sales(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Load the bronze carts; return the per-product totals that changed, before and after."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        SILVER_CART_ITEMS, BRONZE_CARTS
    )
    return incremental.load_carts_and_totals(warehouse, run)


def product_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive catalogue extracts."""
    return history.build_change_feed(TableFolder(spark, data_dir).read(FEED_PAYLOADS))


def product_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's title, category, brand and price."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    history.update_product_history(warehouse, source.read(FEED_PAYLOADS))
    return warehouse.read(history.PRODUCT_HISTORY)


def cart_lines_price_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cart line to the catalogue price in effect when its cart first arrived."""
    return history.join_lines_to_effective_price(
        TableFolder(spark, data_dir).read(FEED_PAYLOADS)
    )


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema; return the facts with their keys and dimension attributes."""
    warehouse = TableFolder(spark, data_dir).working_copy(*SILVER_TABLES)
    star.publish_star_schema(warehouse)
    return star.join_facts_to_dimensions(warehouse).select(
        "cart_id",
        "product_id",
        "user_id",
        "product_key",
        "user_key",
        "date_key",
        "known_product",
        "category",
        "quantity",
        "line_discounted_total",
    )
