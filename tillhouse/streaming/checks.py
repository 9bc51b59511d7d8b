"""Streaming data quality checks for carts."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    unix_micros,
)

from tillhouse.feed.payloads import FETCH_ORDER
from tillhouse.feed.records import HEADER_COLUMNS, explode_merged_items
from tillhouse.functions.numbers import MONEY_TYPE, array_sum
from tillhouse.functions.times import to_microseconds
from tillhouse.operators.rows import union_by_name
from tillhouse.quality import subjects
from tillhouse.quality.rulebook import get_rules_for_subjects
from tillhouse.quality.rules import REJECT, VIOLATION_COLUMNS, find_violations
from tillhouse.run import RunContext
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.warehouse import Warehouse, collect_partition_names
from tillhouse.streaming.job import StreamJob, add_new_rows, parse_loadable_records
from tillhouse.tables import Table, day_partition_expr

ORIGIN_COLUMNS = {"payload_id": "bigint", "record_no": "int", "run_id": "string"}
VIOLATION_SCHEMA = {**ORIGIN_COLUMNS, **dict.fromkeys(VIOLATION_COLUMNS, "string")}
VIOLATION_KEY = ("payload_id", "record_no", "rule_name", "entity_key")
CART_CHECK_LOG = Table(
    "cart_check_log", VIOLATION_SCHEMA, VIOLATION_KEY, partition="run_id"
)
CART_REJECTS = Table(
    "cart_rejects", VIOLATION_SCHEMA, VIOLATION_KEY, partition="run_id"
)

# A line is covered if its product was delivered within this window around the cart's fetch time.
COVER_BEFORE = timedelta(hours=26)
COVER_AFTER = timedelta(hours=2)
# A delivery can therefore cover carts from the previous UTC day through two days after its own.
COVERAGE_DAY_OFFSETS = range(-1, 3)

PRODUCT_DELIVERIES = Table(
    "product_deliveries",
    {
        "product_id": "bigint",
        "day": "bigint",
        "first_at": "timestamp",
        "last_at": "timestamp",
    },
    key=("product_id", "day"),
    partition="day",
)
UNCOVERED_LINES = Table(
    "uncovered_lines",
    {
        "payload_id": "bigint",
        "record_no": "int",
        "product_id": "bigint",
        "cart_id": "bigint",
        "quantity": "int",
        "fetched_at": "timestamp",
    },
    key=("payload_id", "record_no", "product_id"),
    partition=day_partition_expr("fetched_at"),
)


def cart_checks_stream(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Build a job that logs each cart violation once and quarantines those with reject severity.

    Each cart version is validated independently, using only single-record rules. Blocking
    violations are logged but don't stop the stream.
    """
    warehouse.create(CART_CHECK_LOG, CART_REJECTS)
    carts = parse_loadable_records(payloads, "carts", *HEADER_COLUMNS, "items")

    def process_batch(batch_df: DataFrame, _: RunContext) -> None:
        with cached(find_cart_violations(batch_df)) as violations:
            rejects = violations.filter(col("severity") == REJECT)
            run_concurrently(
                warehouse.spark,
                partial(add_new_rows, warehouse, CART_CHECK_LOG, violations),
                partial(add_new_rows, warehouse, CART_REJECTS, rejects),
            )

    return StreamJob("cart_checks", warehouse, carts, process_batch)


def find_cart_violations(carts: DataFrame) -> DataFrame:
    """Find header, line and reconciliation violations in typed carts, without a shuffle."""
    line_sums = {
        "lines_total": array_sum(col("items.line_total"), MONEY_TYPE),
        "lines_quantity": array_sum(col("items.quantity"), "bigint"),
    }
    dfs_by_subject = {
        subjects.CART: carts,
        subjects.LINE: subjects.with_expected_total(
            explode_merged_items(carts, *ORIGIN_COLUMNS)
        ),
        subjects.CART_WITH_LINE_SUMS: subjects.with_total_difference(
            carts.withColumns(line_sums)
        ),
    }
    return union_by_name(
        find_violations(df, get_rules_for_subjects(subject), keep=list(ORIGIN_COLUMNS))
        for subject, df in dfs_by_subject.items()
    )


def orphan_lines_stream(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Maintain `uncovered_lines`: cart lines with no product delivery in their coverage window.

    A line is reported immediately and retracted when a matching delivery arrives, however late. A
    stream-stream outer join can do neither, because it waits for a watermark and then evicts state.
    """
    warehouse.create(UNCOVERED_LINES)
    products = parse_loadable_records(payloads, "products", "product_id")
    lines = explode_merged_items(
        parse_loadable_records(payloads, "carts", "cart_id", "items"), *FETCH_ORDER
    )
    lines_and_products = union_by_name([lines, products]).select(
        *UNCOVERED_LINES.columns
    )

    def process_batch(batch_df: DataFrame, _: RunContext) -> None:
        new_lines = batch_df.filter(isnotnull("cart_id"))
        delivery_days = _upsert_product_deliveries(
            warehouse, batch_df.filter(isnull("cart_id"))
        )
        affected_days = collect_partition_names(
            new_lines, UNCOVERED_LINES
        ) | _expand_day_partitions(delivery_days, +1)
        if affected_days:
            candidate_lines = warehouse.read(
                UNCOVERED_LINES, affected_days
            ).unionByName(new_lines)
            deliveries = warehouse.read(
                PRODUCT_DELIVERIES, _expand_day_partitions(affected_days, -1)
            )
            warehouse.replace(
                UNCOVERED_LINES,
                _find_uncovered_lines(candidate_lines, deliveries),
                affected_days,
            )

    return StreamJob("orphan_lines", warehouse, lines_and_products, process_batch)


def _upsert_product_deliveries(warehouse: Warehouse, products: DataFrame) -> set[str]:
    """Upsert each product's first and last delivery time per day, and return the affected days.

    These two are sufficient: the coverage window is longer than a day, so if it contains any of a
    day's deliveries, it also contains the first or the last.
    """
    deliveries = products.select(
        "product_id", expr(day_partition_expr("fetched_at")), "fetched_at", "fetched_at"
    )
    deliveries = deliveries.toDF(*PRODUCT_DELIVERIES.columns)

    def merge_deliveries(existing_df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        ]
        return (
            existing_df.unionByName(deliveries)
            .groupBy(*PRODUCT_DELIVERIES.key)
            .agg(*agg_exprs)
        )

    return warehouse.merge(PRODUCT_DELIVERIES, deliveries, merge_deliveries)


def _expand_day_partitions(days: set[str], direction: int) -> set[str]:
    """Map delivery days to the cart days they can cover (+1), or the reverse (-1)."""
    return {
        str(int(day) + direction * offset)
        for day in days
        for offset in COVERAGE_DAY_OFFSETS
    }


def _find_uncovered_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    def is_in_coverage_window(timestamp_col: str) -> Column:
        lead_micros = unix_micros("fetched_at") - unix_micros(timestamp_col)
        return lead_micros.between(
            -to_microseconds(COVER_AFTER), to_microseconds(COVER_BEFORE)
        )

    cart_days = array(*(col("day") + offset for offset in COVERAGE_DAY_OFFSETS))
    deliveries_by_cart_day = deliveries.select(
        col("product_id").alias("delivered_id"),
        "first_at",
        "last_at",
        explode(cart_days).alias("cart_day"),
    )
    join_condition = (
        (col("product_id") == col("delivered_id"))
        & (expr(day_partition_expr("fetched_at")) == col("cart_day"))
        & (is_in_coverage_window("first_at") | is_in_coverage_window("last_at"))
    )
    return lines.join(deliveries_by_cart_day, join_condition, "left_anti").distinct()
