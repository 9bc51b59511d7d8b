"""Streaming queries. Each runs its job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.daily import get_run_history
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.sources.folder import TableFolder
from tillhouse.streaming import checks, layers, monitors, prices, sales
from tillhouse.streaming.job import StreamJob
from tillhouse.tables import (
    BRONZE_CARTS,
    FEED_PAYLOADS,
    QUALITY_CHECK_LOG,
    SILVER_PRODUCTS,
    Table,
)


def stream_bronze_carts(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Update `bronze_carts` from the payload stream and return the table."""
    source = TableFolder(spark, data_dir)
    job = layers.bronze_stream(
        source.working_copy(BRONZE_CARTS), source.stream(FEED_PAYLOADS), "carts"
    )
    return _run_and_read_table(job, BRONZE_CARTS, run)


def stream_silver_products(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Update `silver_products` from the payload stream and return the table."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy(SILVER_PRODUCTS)
    job = layers.silver_products_stream(warehouse, source.stream(FEED_PAYLOADS))
    return _run_and_read_table(job, SILVER_PRODUCTS, run)


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate live sales by category using the latest version of each cart."""
    source = TableFolder(spark, data_dir)
    payloads_df = source.stream(FEED_PAYLOADS)
    job = sales.category_sales_stream(
        source.working_copy(), payloads_df, source.silver.products
    )
    return _run_and_read_table(job, sales.LIVE_SALES)


def stream_cart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every incoming cart and return the deduplicated violation log."""
    source = TableFolder(spark, data_dir)
    job = checks.cart_checks_stream(source.working_copy(), source.stream(FEED_PAYLOADS))
    return _run_and_read_table(job, checks.CART_CHECK_LOG)


def stream_orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines with no matching product record in the time window around the cart."""
    source = TableFolder(spark, data_dir)
    job = checks.orphan_lines_stream(
        source.working_copy(), source.stream(FEED_PAYLOADS)
    )
    return _run_and_read_table(job, checks.UNCOVERED_LINES)


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change event whenever a product's incoming price differs from its previous price."""
    source = TableFolder(spark, data_dir)
    job = prices.price_changes_stream(
        source.working_copy(), source.stream(FEED_PAYLOADS)
    )
    return _run_and_read_table(job, prices.PRICE_CHANGES)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, retries, rejections and elements per feed and hour."""
    source = TableFolder(spark, data_dir)
    job = monitors.feed_health_stream(
        source.working_copy(), source.stream(FEED_PAYLOADS)
    )
    return _run_and_read_table(job, monitors.FEED_HEALTH)


def stream_gate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each run and table with a blocking violation in the audit log."""
    source = TableFolder(spark, data_dir)
    job = monitors.gate_alerts_stream(
        source.working_copy(), source.stream(QUALITY_CHECK_LOG)
    )
    return _run_and_read_table(job, monitors.GATE_ALERTS)


def stream_gated_publish(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Run the full pipeline per micro-batch; return the gate results and gold state after each."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    layers.gated_publish_stream(warehouse, source.stream(FEED_PAYLOADS)).catch_up(
        run.at
    )
    return get_run_history(warehouse)


def _run_and_read_table(
    job: StreamJob, table: Table, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    job.catch_up(run.at)
    return job.warehouse.read(table).select(*table.columns)
