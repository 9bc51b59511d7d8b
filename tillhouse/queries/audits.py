"""Audit queries: audit log trends, column profiles, and diagnostics for issues no rule covers."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import audit, bridge, diagnostics, profile, trends
from tillhouse.sources.folder import TableFolder
from tillhouse.tables import (
    BRONZE_CARTS,
    BRONZE_PRODUCTS,
    QUALITY_CHECK_LOG,
    QUALITY_RULES,
)


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule and logged run, with counts of new and resolved violations."""
    source = TableFolder(spark, data_dir)
    return trends.build_rule_report(
        source.read(QUALITY_CHECK_LOG), source.read(QUALITY_RULES)
    )


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how long each violation lasted, treating each recurrence as a separate episode."""
    return trends.find_violation_streaks(
        TableFolder(spark, data_dir).read(QUALITY_CHECK_LOG)
    )


def rule_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs in which a rule's violation count spiked above its recent baseline."""
    return trends.detect_violation_spikes(
        TableFolder(spark, data_dir).read(QUALITY_CHECK_LOG)
    )


def compact_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the audit log without the duplicates left by replayed runs, and return it."""
    warehouse = TableFolder(spark, data_dir).working_copy(QUALITY_CHECK_LOG)
    audit.compact_log(warehouse)
    return warehouse.read(QUALITY_CHECK_LOG)


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, range and skew of every silver column."""
    return profile.profile_columns(TableFolder(spark, data_dir).silver.by_name())


def repeated_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products repeated within a bronze cart, and what deduplicating them would lose."""
    return diagnostics.find_repeated_lines(
        TableFolder(spark, data_dir).read(BRONZE_CARTS)
    )


def bronze_silver_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between bronze and silver, with the pending and stale columns."""
    source = TableFolder(spark, data_dir)
    return diagnostics.diff_bronze_and_silver(
        source.read(BRONZE_PRODUCTS), source.silver.products
    )


def resubmitted_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts that duplicate an earlier cart from the same user under a new id."""
    silver = TableFolder(spark, data_dir).silver
    return diagnostics.find_resubmitted_carts(silver.carts, silver.items)


def headers_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carts that have an amount or quantity but no lines, which reconciliation misses."""
    silver = TableFolder(spark, data_dir).silver
    return diagnostics.headers_without_lines(silver.carts, silver.items)


def unknown_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold products that are missing from the catalogue, with the cause and lost sales."""
    source = TableFolder(spark, data_dir)
    silver = source.silver
    return diagnostics.find_unknown_products(
        silver.items, silver.products, source.read(BRONZE_PRODUCTS)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile net revenue in the cart headers to net revenue in gold, step by step."""
    return bridge.build_revenue_bridge(TableFolder(spark, data_dir).silver)


def line_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart lines priced far from their product's median price."""
    return diagnostics.find_price_outliers(TableFolder(spark, data_dir).silver.items)


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalogue entries that are transitively linked by a shared SKU or barcode."""
    return diagnostics.find_duplicate_products(
        TableFolder(spark, data_dir).read(BRONZE_PRODUCTS)
    )
