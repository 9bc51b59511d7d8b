"""Views over the silver tables that the built-in rules are evaluated against."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    row_number,
    when,
)

from tillhouse.functions.numbers import rounded_ratio
from tillhouse.functions.text import is_blank
from tillhouse.operators.rows import can_broadcast
from tillhouse.quality.rules import Rule, RuleSubject
from tillhouse.session import run_concurrently
from tillhouse.tables import (
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    SilverTables,
)


def with_expected_total(lines_df: DataFrame) -> DataFrame:
    """Add `expected_total`, the expected value of `line_total`, to cart lines."""
    return lines_df.withColumn("expected_total", col("unit_price") * col("quantity"))


def with_total_difference(carts_df: DataFrame) -> DataFrame:
    """Add `gap`, the difference between a cart header's `total` and its `lines_total`."""
    return carts_df.withColumn("gap", col("total") - col("lines_total"))


def with_unbranded_pct(counts_df: DataFrame) -> DataFrame:
    """Add `unbranded_pct`, the `unbranded` count as a percentage of the `products` count."""
    percentage = rounded_ratio(100 * col("unbranded"), col("products"), 1)
    return counts_df.withColumn("unbranded_pct", percentage)


def unknown_product_ids(silver: SilverTables) -> DataFrame:
    """Return line product ids missing from the catalogue, deduplicating before the anti join."""
    return (
        silver.items.select("product_id")
        .distinct()
        .join(silver.products, "product_id", "anti")
    )


def carts_at_odds(silver: SilverTables) -> DataFrame:
    """Return carts whose lines have no header or do not match it on amount, quantity or user.

    Lines are aggregated per cart before the join. Headers without lines are excluded.
    """
    line_totals_df = silver.items.groupBy("cart_id").agg(
        F.sum("line_total").alias("lines_total"),
        F.sum("quantity").alias("lines_quantity"),
        when(F.min("user_id") == F.max("user_id"), F.min("user_id")).alias(
            "only_user_id"
        ),
    )
    header_user = col("user_id").alias("header_user_id")
    headers_df = silver.carts.select("cart_id", header_user, "total", "total_quantity")
    return (
        with_total_difference(line_totals_df.join(headers_df, "cart_id", "left"))
        .withColumn("same_user", expr("(only_user_id = header_user_id) IS TRUE"))
        .filter("NOT same_user OR gap != 0 OR total_quantity != lines_quantity")
    )


def with_shared_line_scan(
    rules: Sequence[Rule], silver: SilverTables
) -> Sequence[Rule]:
    """Rewrite the rules so that the three line-level subjects share one scan of these tables.

    The shared scan keeps every line and flags the invalid ones. A subject with too many invalid
    keys to broadcast keeps its own scan, so that only the keys of the lines are ever shuffled.
    """
    if not {LINE, LINE_WITHOUT_PRODUCT, LINE_WITH_HEADER} <= {
        rule.subject for rule in rules
    }:
        return rules
    lines_df, filters = _get_lines(silver), {LINE: "true"}
    tasks = partial(_get_unknown_products, silver), partial(
        silver.stored, _number_mismatched_headers
    )
    unknown_products_df, mismatched_headers_df = run_concurrently(
        lines_df.sparkSession, *tasks
    )
    if can_broadcast(unknown_products_df):
        lines_df = _get_lines_with_unknown_product(silver, among=lines_df)
        filters[LINE_WITHOUT_PRODUCT] = "is_unknown IS TRUE"
    if can_broadcast(mismatched_headers_df):
        lines_df = _get_lines_with_mismatched_header(silver, among=lines_df)
        # Duplicate headers fan out the join, but the other rules must see each line only once.
        filters = {
            subject: f"{sql} AND ifnull(header_no, 1) = 1"
            for subject, sql in filters.items()
        }
        filters[LINE_WITH_HEADER] = "header_no IS NOT NULL"
    shared_subject = replace(LINE, rows=lambda _: lines_df)

    def rewrite_rule(rule: Rule) -> Rule:
        broken_when = f"{filters[rule.subject]} AND ({rule.broken_when})"
        return replace(rule, subject=shared_subject, broken_when=broken_when)

    return [rewrite_rule(rule) if rule.subject in filters else rule for rule in rules]


def _summarize_catalogue(silver: SilverTables) -> DataFrame:
    unbranded_count = count_if(isnull("brand")).alias("unbranded")
    return with_unbranded_pct(
        silver.products.agg(count("*").alias("products"), unbranded_count)
    )


def _count_products_by_sku(silver: SilverTables) -> DataFrame:
    products_with_sku_df = silver.products.filter(~is_blank(col("sku")))
    return products_with_sku_df.groupBy("sku").agg(count("*").alias("products"))


def _count_carts(silver: SilverTables) -> DataFrame:
    return silver.carts.agg(count("*").alias("carts"))


def _get_lines(silver: SilverTables) -> DataFrame:
    return with_expected_total(silver.items)


def _get_unknown_products(silver: SilverTables) -> DataFrame:
    return silver.stored(unknown_product_ids).withColumn("is_unknown", lit(True))


def _get_mismatched_headers(silver: SilverTables) -> DataFrame:
    return (
        silver.stored(carts_at_odds)
        .filter("NOT same_user")
        .select("cart_id", "header_user_id")
    )


def _number_mismatched_headers(silver: SilverTables) -> DataFrame:
    cart_window = Window.partitionBy("cart_id").orderBy("header_user_id")
    return _get_mismatched_headers(silver).withColumn(
        "header_no", row_number().over(cart_window)
    )


def _get_lines_with_unknown_product(
    silver: SilverTables, among: DataFrame | None = None
) -> DataFrame:
    """Return lines with an unknown product, or all of `among` with `is_unknown` set on those lines."""
    if among is None:
        return silver.items.join(
            _get_unknown_products(silver), "product_id", "left_semi"
        )
    return among.join(_get_unknown_products(silver), "product_id", "left")


def _get_lines_with_mismatched_header(
    silver: SilverTables, among: DataFrame | None = None
) -> DataFrame:
    """Return lines with a mismatched header, or all of `among` with `header_no` set on those lines."""
    if among is None:
        return silver.items.join(_get_mismatched_headers(silver), "cart_id")
    return among.join(silver.stored(_number_mismatched_headers), "cart_id", "left")


PRODUCT = RuleSubject(
    SILVER_PRODUCTS, SILVER_PRODUCTS.key, lambda silver: silver.products
)
SKU = RuleSubject(SILVER_PRODUCTS, ("sku",), _count_products_by_sku)
CATALOGUE = RuleSubject(SILVER_PRODUCTS, (), _summarize_catalogue)

CART = RuleSubject(SILVER_CARTS, SILVER_CARTS.key, lambda silver: silver.carts)
CART_TABLE = RuleSubject(SILVER_CARTS, (), _count_carts)

LINE = RuleSubject(SILVER_CART_ITEMS, SILVER_CART_ITEMS.key, _get_lines)

# These three subjects contain only candidate violations. Their keys are first computed from aggregates
# and materialized, so only matching lines are fetched, without a shuffle if the key set is small.
LINE_WITHOUT_PRODUCT = RuleSubject(
    SILVER_CART_ITEMS, LINE.key, _get_lines_with_unknown_product
)
LINE_WITH_HEADER = RuleSubject(
    SILVER_CART_ITEMS, LINE.key, _get_lines_with_mismatched_header
)
CART_WITH_LINE_SUMS = RuleSubject(
    SILVER_CART_ITEMS, CART.key, lambda silver: silver.stored(carts_at_odds)
)
