"""Cross-layer jobs: the silver load with its quality gates, the gold load and the daily run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.plans import daily, gold, guarded, repair, silver
from tillhouse.plans.backfill import backfill
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRONZE_TABLES,
    FEED_PAYLOADS,
    GOLD_SALES_BY_CATEGORY,
    GOLD_TOP_PRODUCTS,
    QUALITY_CHECK_LOG,
    QUALITY_VERDICTS,
    SILVER_CART_ITEMS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
    Table,
)

VERDICT_COLUMNS = ("blocking", "rejets", "avertissements", "verdict")


def ingest_silver(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Load and validate all three silver tables; return each table's verdict, pass or fail."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy(*BRONZE_TABLES, *SILVER_TABLES, QUALITY_CHECK_LOG)
    silver.refresh_silver(warehouse, run)
    verdicts_df = warehouse.read(QUALITY_VERDICTS)
    return verdicts_df.select(
        "target_table", "total_rows", "upserted_rows", *VERDICT_COLUMNS
    )


def gold_sales_by_category(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Publish revenue, units sold, discount rate and average basket value per category."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        SILVER_CART_ITEMS, SILVER_PRODUCTS
    )
    gold.publish_table(warehouse, GOLD_SALES_BY_CATEGORY, run)
    return _read_gold_table(warehouse, GOLD_SALES_BY_CATEGORY)


def gold_top_products(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Publish the 20 products with the highest net revenue."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        SILVER_CART_ITEMS, SILVER_PRODUCTS
    )
    gold.publish_table(warehouse, GOLD_TOP_PRODUCTS, run)
    return _read_gold_table(warehouse, GOLD_TOP_PRODUCTS)


def ingest_gold(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Reload both gold tables; return the union of their rows, with the metrics they share."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        SILVER_CART_ITEMS, SILVER_PRODUCTS
    )
    gold.publish_gold(warehouse, run)

    def select_common_columns(table: Table, product_id: Column) -> DataFrame:
        return warehouse.read(table).select(
            lit(table.name).alias("gold_table"),
            col(table.key[0]).cast("string").alias("row_key"),
            "category",
            product_id.cast("bigint").alias("product_id"),
            "quantite_vendue",
            "ca_net",
            "nb_paniers",
        )

    categories_df = select_common_columns(GOLD_SALES_BY_CATEGORY, lit(None))
    return categories_df.union(
        select_common_columns(GOLD_TOP_PRODUCTS, col("product_id"))
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Load the whole feed into a new warehouse; return gold, or no rows if a quality gate fails."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    daily.run_daily(warehouse, source.read(FEED_PAYLOADS), run)
    return _read_gold_table(warehouse, GOLD_SALES_BY_CATEGORY)


def daily_run_with_restart(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Simulate a restart of the daily run between two silver writes; return the control totals."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy(*BRONZE_TABLES, *SILVER_TABLES, QUALITY_CHECK_LOG)
    daily.run_daily(
        warehouse, source.read(FEED_PAYLOADS), run, stop_after="silver_products"
    )

    reopened_warehouse = Warehouse(spark, warehouse.root)
    daily.run_daily(reopened_warehouse, source.read(FEED_PAYLOADS), run)
    return daily.compute_control_totals(reopened_warehouse)


def guarded_daily_runs(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Process each feed run with both quality gates; return its outcome and the resulting state."""
    source = TableFolder(spark, data_dir)
    return guarded.run_all_guarded(
        source.working_copy(), source.read(FEED_PAYLOADS), run.at
    )


def backfill_runs(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Replay every feed run into a new warehouse; return each run's verdicts and gold state."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    backfill(warehouse, source.read(FEED_PAYLOADS), run.at)
    return daily.get_run_history(warehouse).select(
        "run_id",
        "target_table",
        "total_rows",
        *VERDICT_COLUMNS,
        "gold_run_id",
        "gold_ca_net"
    )


def rebuild_from_bronze(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Rebuild silver and gold from bronze alone; return the rebuilt sales by category."""
    warehouse = TableFolder(spark, data_dir).working_copy(*BRONZE_TABLES)
    repair.rebuild_silver_and_gold(warehouse, run)
    return _read_gold_table(warehouse, GOLD_SALES_BY_CATEGORY)


def _read_gold_table(warehouse: Warehouse, table: Table) -> DataFrame:
    return warehouse.read(table).drop("computed_at")
