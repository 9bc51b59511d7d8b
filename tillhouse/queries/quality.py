"""Data quality queries: rule checks by table and topic, the quality gate, and audit logging."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.quality import audit, gate, rulebook, sql_rules, subjects
from tillhouse.quality.policy import DEFAULT_POLICY, QualityPolicy
from tillhouse.quality.rulebook import get_rules_by_name, get_rules_for_subjects
from tillhouse.quality.rules import VIOLATION_COLUMNS, Rule, check_rules
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.sources.folder import TableFolder
from tillhouse.tables import QUALITY_CHECK_LOG, QUALITY_REJECTS


def check_silver_products(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return violations of all eight product rules."""
    return _get_violations(spark, data_dir, rulebook.PRODUCT_RULES, run)


def check_silver_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of all five cart header rules."""
    return _get_violations(spark, data_dir, rulebook.CART_RULES)


def check_silver_cart_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return violations of all eight cart item rules."""
    return _get_violations(spark, data_dir, rulebook.ITEM_RULES)


def product_field_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check products for blank required fields, out-of-range values and stock status mismatches."""
    rules = get_rules_by_name(
        "products_mandatory_not_blank",
        "products_domain_valid",
        "products_stock_status_coherent",
    )
    return _get_violations(spark, data_dir, rules)


def product_time_rules(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Check for product update timestamps that are in the future or before creation."""
    rules = get_rules_by_name(
        "products_updated_not_future", "products_updated_after_created"
    )
    return _get_violations(spark, data_dir, rules, run)


def product_table_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run table-level product checks: empty table, duplicate SKUs and too many missing brands."""
    return _get_violations(
        spark, data_dir, get_rules_for_subjects(subjects.CATALOGUE, subjects.SKU)
    )


def item_reference_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cart lines for an unknown product, a missing header or a user mismatch with the header."""
    rules = get_rules_for_subjects(
        subjects.LINE_WITHOUT_PRODUCT, subjects.LINE_WITH_HEADER
    )
    return _get_violations(spark, data_dir, rules)


def item_reconciliation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cart header's amount and units against the sum of its lines."""
    return _get_violations(
        spark, data_dir, get_rules_for_subjects(subjects.CART_WITH_LINE_SUMS)
    )


def item_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check cart lines for out-of-range values, incorrect totals and net amounts above gross."""
    return _get_violations(spark, data_dir, get_rules_for_subjects(subjects.LINE))


def custom_sql_check(
    spark: SparkSession,
    data_dir: str,
    rules_folder: str = sql_rules.SHOP_RULES_DIR,
    run: RunContext = DEFAULT_RUN,
) -> DataFrame:
    """Run a directory of SQL rules and return the logged violations with the action each triggers."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    policy = QualityPolicy(rules=(), sql_rules_folder=rules_folder)
    audit.log_violations(warehouse, policy.violations(source.silver, run), [run.run_id])
    action_col = sql_rules.severity_to_action(col("severity")).alias("effect")
    return warehouse.read(QUALITY_CHECK_LOG).select(*VIOLATION_COLUMNS, action_col)


def quality_gate(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Summarize each silver table's violations by severity and whether it passes the quality gate."""
    silver = TableFolder(spark, data_dir).silver
    return gate.verdicts(check_rules(rulebook.RULES, silver, run), silver.by_name())


def append_quality_log(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Append the run's violations to the audit log and return the updated log."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy(QUALITY_CHECK_LOG)
    audit.log_violations(
        warehouse, DEFAULT_POLICY.violations(source.silver, run), [run.run_id]
    )
    return warehouse.read(QUALITY_CHECK_LOG)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Write the run's rejected records to the quarantine table and return that table."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    warehouse.create(QUALITY_REJECTS)
    audit.quarantine_rejects(
        warehouse, DEFAULT_POLICY.violations(source.silver, run), [run.run_id]
    )
    return warehouse.read(QUALITY_REJECTS)


def _get_violations(
    spark: SparkSession,
    data_dir: str,
    rules: Iterable[Rule],
    run: RunContext = DEFAULT_RUN,
) -> DataFrame:
    return check_rules(rules, TableFolder(spark, data_dir).silver, run).select(
        *VIOLATION_COLUMNS
    )
