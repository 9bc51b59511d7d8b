"""Tests for gold tables and reports on edge cases not covered by the sample data."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.builders import NOW, RUN, make_silver
from tests.helpers import values
from tillhouse.analytics import assortment, sales
from tillhouse.plans import gold
from tillhouse.quality import diagnostics
from tillhouse.queries import audits
from tillhouse.tables import GOLD_SALES_BY_CATEGORY


def make_silver_with_sales(spark, *lines):
    """Build silver tables with one product per cart line, numbered from 1, each in its own category."""
    numbered_lines = list(enumerate(lines, start=1))
    products = [
        {"product_id": n, "category": f"c{n}", "stock": 1} for n, _ in numbered_lines
    ]
    items = [{"cart_id": 1, "product_id": n} | line for n, line in numbered_lines]
    return make_silver(spark, products, items=items)


def make_silver_with_revenue(spark, *amounts):
    return make_silver_with_sales(
        spark, *({"line_discounted_total": amount} for amount in amounts)
    )


def test_top_products_ranks_null_revenue_first_and_breaks_ties_by_id(spark):
    silver = make_silver_with_revenue(spark, 5, 9, None, 9, 5)
    top_df = sales.top_products(silver.items, silver.products, count=4)
    assert values(top_df, "rang", "product_id") == [(1, 3), (2, 2), (3, 4), (4, 1)]


def test_ratios_are_null_for_zero_divisor_or_null_amount(spark):
    silver = make_silver_with_sales(
        spark, {"line_total": 0, "line_discounted_total": 3}, {"line_total": 5}
    )
    metrics_df = sales.by_category(silver.items, silver.products)
    assert values(metrics_df, "category", "remise_moyenne_pct", "panier_moyen") == [
        ("c1", None, 3),
        ("c2", None, None),
    ]


def test_gold_drops_stale_categories_and_is_unchanged_after_overflow(spark, warehouse):
    for silver in (
        make_silver_with_revenue(spark, 1, 2),
        make_silver_with_revenue(spark, 3),
    ):
        gold.publish_table(warehouse, GOLD_SALES_BY_CATEGORY, RUN, silver)
    overflowing_silver = make_silver_with_sales(
        spark, {"line_total": 1, "line_discounted_total": 500}
    )
    with pytest.raises(Exception, match="OUT_OF_RANGE"):
        gold.publish_table(warehouse, GOLD_SALES_BY_CATEGORY, RUN, overflowing_silver)
    assert values(warehouse.read(GOLD_SALES_BY_CATEGORY), "category", "ca_net") == [
        ("c1", 3)
    ]


def test_revenue_class_ends_at_exact_cumulative_share_threshold(spark):
    silver = make_silver_with_revenue(spark, 80, 15, 5, 0, -1, None)
    classified_df = assortment.classify_products_by_revenue(
        silver.items, silver.products
    )
    assert values(classified_df, "product_id", "revenue_class") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_demand_window_covers_last_168_hours_with_exclusive_start(spark):
    week_ago = NOW - timedelta(hours=168)
    timestamps = [NOW, week_ago + timedelta(microseconds=1), week_ago, None]
    lines = [
        {"transformed_at": ts, "quantity": n}
        for n, ts in enumerate(timestamps, start=1)
    ]
    silver = make_silver_with_sales(spark, *lines)
    coverage_df = assortment.compute_stock_coverage(silver.items, silver.products)
    assert values(coverage_df, "product_id", "days_of_cover", "state") == [
        (1, 7, "covered"),
        (2, Decimal("3.5"), "short"),
        (3, None, "idle"),
        (4, None, "idle"),
    ]


def test_rolling_7_day_window_uses_shop_time_zone(spark):
    timestamps = [datetime(2024, 10, day, 22, 30, tzinfo=UTC) for day in (21, 28, 29)]
    line = {"product_id": 1, "line_discounted_total": 1}
    items = [
        line | {"cart_id": n, "transformed_at": ts} for n, ts in enumerate(timestamps)
    ]
    silver = make_silver(spark, [{"product_id": 1}], items=items)
    daily_df = sales.aggregate_by_load_date(silver.items, silver.products)
    assert values(daily_df, "load_date", "net_7_days") == [
        (date(2024, 10, 22), 1),
        (date(2024, 10, 28), 2),
        (date(2024, 10, 29), 2),
    ]


def test_resubmitted_carts_exclude_swapped_quantities_and_other_users(spark):
    quantities_by_cart = {1: (1, 2), 2: (2, 1), 3: (1, 2), 4: (1, 2)}
    carts = [
        {"cart_id": cart_id, "user_id": 8 if cart_id == 4 else 7}
        for cart_id in quantities_by_cart
    ]
    items = [
        {"cart_id": cart_id, "product_id": product_id, "quantity": quantity}
        for cart_id, quantities in quantities_by_cart.items()
        for product_id, quantity in enumerate(quantities, start=1)
    ]
    silver = make_silver(spark, carts=carts, items=items)
    assert values(diagnostics.find_resubmitted_carts(silver.carts, silver.items)) == [
        (3, 7, 1, 2, None)
    ]


def test_revenue_bridge_steps_sum_to_gold_total(spark, sample):
    *steps, gold_row = values(audits.revenue_bridge(spark, sample), "step_no", "net")
    assert sum(net for _, net in steps) == gold_row[1]
