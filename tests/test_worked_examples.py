"""Tests for query edge cases, using small synthetic inputs and hand-computed expected results."""

import json
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    BASE_FETCH_TIME,
    make_cart,
    make_cart_line,
    make_product,
    make_response,
    write_table,
)
from tests.helpers import values
from tillhouse import tables
from tillhouse.quality import diagnostics
from tillhouse.queries import audits, feed, history, reports, silver

TABLES = {
    "feed": tables.FEED_PAYLOADS,
    "bronze": tables.BRONZE_PRODUCTS,
    "products": tables.SILVER_PRODUCTS,
    "carts": tables.SILVER_CARTS,
    "items": tables.SILVER_CART_ITEMS,
    "log": tables.QUALITY_CHECK_LOG,
    "rules": tables.QUALITY_RULES,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query and collects the selected columns. Tables not passed in are empty."""

    def run_query(query, *columns, **rows_by_table):
        for name, table in TABLES.items():
            write_table(tmp_path, table, rows_by_table.get(name, []))
        return values(query(spark, str(tmp_path)), *columns)

    return run_query


def make_daily_responses(entity, *extracts, first_id=1):
    indexed_extracts = enumerate(extracts)
    return [
        make_response(first_id + n, entity, records, run_id=f"day-{n + 1}")
        for n, records in indexed_extracts
    ]


def make_bronze_rows(*records):
    json_strings = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    return [
        {"product_id": product_id, "content": content}
        for product_id, content in enumerate(json_strings, 1)
    ]


def make_sale_row(cart_id, product_id, net=None, **columns):
    return {
        "cart_id": cart_id,
        "product_id": product_id,
        "line_discounted_total": net,
    } | columns


def make_basket_rows(*baskets):
    return [
        make_sale_row(cart_id, product_id)
        for cart_id, basket in enumerate(baskets)
        for product_id in basket
    ]


def make_log_rows(rule, *keys_by_day):
    defaults = {"id": 1, "target_table": "t", "rule_name": rule, "severity": "reject"}
    indexed_keys = enumerate(keys_by_day, 1)
    return [
        defaults | {"run_id": f"day-{n}", "entity_key": k}
        for n, keys in indexed_keys
        for k in keys
    ]


def test_page_is_reported_failed_only_if_all_attempts_fail(run):
    attempts = [
        make_response(1, "carts", page_no=1),
        make_response(2, "carts", page_no=1, hours=1, http_status=500),
        *[make_response(3, "carts", page_no=2, http_status=None)] * 2,
        make_response(4, "carts", page_no=2, body=" "),
    ]
    assert run(feed.lost_pages, feed=attempts) == [
        ("carts", "day-1", 2, 2, BASE_FETCH_TIME, "blank")
    ]


def test_record_accounting_assigns_each_record_exactly_one_outcome(run):
    records = [
        None,
        {"id": 1.0},
        make_product(1),
        make_product("1"),
        make_product(2),
        {"id": 3},
    ]
    responses = [
        *[make_response(1, "products", [make_product(9), 5], page_no=2)] * 2,
        make_response(2, "products", records),
        make_response(3, "products", [make_product(2)], run_id="day-2"),
        make_response(4, "carts", [make_cart(1)], run_id="day-2", http_status=500),
    ]
    assert run(feed.feed_record_accounting, feed=responses) == [
        ("carts", "day-1", 0, 0, 0, 0, 0, 0, 0),
        ("carts", "day-2", 0, 0, 0, 0, 0, 0, 0),
        ("products", "day-1", 8, 2, 2, 1, 1, 1, 1),
        ("products", "day-2", 1, 0, 0, 0, 0, 0, 1),
    ]


def test_completeness_drift_warns_above_ten_points_and_skips_empty_runs(run):
    def make_products(null_brand_count):
        return [
            make_product(n, brand=None if n < null_brand_count else "")
            for n in range(10)
        ]

    responses = make_daily_responses(
        "products", make_products(0), make_products(1), [], make_products(3)
    )
    assert [
        row for row in run(feed.completeness_drift, feed=responses) if row[1] == "brand"
    ] == [
        ("day-1", "brand", 10, 0, 0, None, False),
        ("day-2", "brand", 10, 1, 10, 0, False),
        ("day-4", "brand", 10, 3, 30, 10, True),
    ]


def test_reviews_preserve_position_and_null_only_unparseable_values(run):
    reviews = [
        None,
        {"rating": "4", "date": "2024-05-01"},
        {"rating": 4.5, "comment": " été "},
    ]
    records = make_bronze_rows(
        make_product(1, reviews=reviews),
        make_product(2, reviews={}),
        {"reviews": reviews},
    )
    assert run(silver.extract_product_reviews, bronze=records) == [
        (1, 2, 4, datetime(2024, 5, 1, tzinfo=UTC), None, None),
        (1, 3, None, None, " été ", None),
    ]


def test_change_feed_ignores_empty_extracts_and_changes_lost_to_rounding(run):
    day_1_products = [make_product(1), make_product(2), make_product(3)]
    day_3_products = [
        make_product(1, price=10.004, weight=5),
        make_product(2, price=9, brand=None),
    ]
    assert run(
        history.product_change_feed,
        feed=make_daily_responses("products", day_1_products, [], day_3_products),
    ) == [
        *(("day-1", product_id, "insert", None, None, 10) for product_id in (1, 2, 3)),
        ("day-3", 2, "update", "brand,price", 10, 9),
        ("day-3", 3, "delete", None, 10, None),
    ]


def test_first_cart_version_is_joined_to_as_of_price(run):
    product_responses = make_daily_responses(
        "products", [make_product(1, price=8)], [], [make_product(1), make_product(2)]
    )
    cart_responses = make_daily_responses(
        "carts",
        [],
        [make_cart(5, make_cart_line(1), make_cart_line(1, 2), make_cart_line(2))],
        [make_cart(5)],
        first_id=10,
    )
    assert run(
        history.cart_lines_price_in_force, feed=product_responses + cart_responses
    ) == [
        (5, 1, "day-2", 3, 10, "day-1", 8, 2),
        (5, 2, "day-2", 1, 10, None, None, None),
    ]


def test_rule_report_deduplicates_replays_and_includes_passing_runs(run):
    log = make_log_rows("r", ["a", "a", None], [None, "b"]) + make_log_rows(
        "retired", [], [], ["a"]
    )
    rules = [{"rule_name": "r", "target_table": "t", "severity": "reject"}]
    columns = ("run_id", "violations", "new_violations", "resolved", "passed")
    assert run(audits.quality_rule_report, *columns, log=log, rules=rules) == [
        ("day-1", 2, 2, 0, False),
        ("day-2", 2, 1, 1, False),
        ("day-3", 0, 0, 2, True),
    ]


def test_recurring_violation_starts_new_episode(run):
    assert run(
        audits.violation_episodes,
        log=make_log_rows("r", [None, None], [None], ["a"], [None]),
    ) == [
        ("t", "r", None, 1, "day-1", "day-2", 2, False),
        ("t", "r", None, 2, "day-4", "day-4", 1, True),
        ("t", "r", "a", 1, "day-3", "day-3", 1, False),
    ]


def test_spike_requires_ten_violations_and_more_than_twice_trailing_week_mean(run):
    counts_by_rule = {
        "doubled": [5, 10],
        "few": [0, 9],
        "old": [70, *[1] * 7, 10],
        "new": [0, 4, 10],
    }
    log = [
        entry
        for rule, daily_counts in counts_by_rule.items()
        for entry in make_log_rows(
            rule, *(map(str, range(count)) for count in daily_counts)
        )
    ]
    alerts = run(audits.rule_spike_alerts, log=log)
    assert alerts == [("day-3", "new", 10, 2), ("day-9", "old", 10, 1)]


def test_bronze_silver_diff_reports_pending_and_stale_rows_and_treats_unloadable_as_absent(
    run,
):
    records = make_bronze_rows(
        make_product(1, price=1.004),
        make_product(2, brand=None),
        {"id": 3},
        make_product(4),
    )
    products = [{"product_id": product_id} for product_id in (1, 2, 3)]
    assert run(audits.bronze_silver_differences, bronze=records, products=products) == [
        (2, "different", "price", "brand"),
        (3, "only_silver", None, None),
        (4, "only_bronze", None, None),
    ]


def test_header_without_lines_is_reported_only_with_nonzero_totals(run):
    header_totals = [
        {"total": 5},
        {"total": 0, "total_quantity": 0},
        {},
        {"total_quantity": 2},
    ]
    carts = [
        {"cart_id": cart_id} | totals for cart_id, totals in enumerate(header_totals, 1)
    ]
    actual = run(audits.headers_without_lines, carts=carts, items=[make_sale_row(1, 1)])
    assert actual == [(4, 7, None, None, 2)]


def test_unknown_products_are_classified_by_cause(run):
    items = [
        make_sale_row(1, 1, 5),
        make_sale_row(2, 1, None, quantity=3),
        make_sale_row(1, 2),
        make_sale_row(1, 3, 4),
        make_sale_row(1, 4, 9),
    ]
    records = make_bronze_rows(make_product(1), make_product(2, stock=1.5))
    products = [{"product_id": 4}]
    assert run(
        audits.unknown_product_sales, items=items, bronze=records, products=products
    ) == [
        (1, 2, 4, 5, "not_loaded_yet", None),
        (2, 1, 1, 0, "unloadable", "stock"),
        (3, 1, 1, 4, "never_delivered", None),
    ]


def test_price_outlier_differs_from_median_by_more_than_factor_of_three(run):
    prices = {1: ["0.99", 1, 2, 4, 9, "9.01", 0, -5], 2: [1, 1, 1, 100, 0]}
    items = [
        make_sale_row(n, product_id, unit_price=price)
        for product_id in prices
        for n, price in enumerate(prices[product_id])
    ]
    assert run(audits.line_price_outliers, items=items) == [
        (0, 1, Decimal("0.99"), 3, 6),
        (5, 1, Decimal("9.01"), 3, 6),
    ]


def test_duplicate_products_link_transitively_by_same_code_type_and_text(run):
    records = make_bronze_rows(
        make_product(1, sku=" ab"),
        make_product(2, sku="AB", meta={"barcode": "7"}),
        make_product(3, sku=" ", meta={"barcode": "7"}),
        make_product(4, sku="7", meta={"barcode": " "}),
        make_product(5, sku=1.1),
        json.dumps(make_product(6, sku=1.1)).replace("1.1", "1.10"),
    )
    groups = run(audits.duplicate_product_groups, bronze=records)
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


def test_resubmitted_carts_are_exact_despite_hash_collisions(run, monkeypatch):
    monkeypatch.setattr(diagnostics, "_line_hash", lambda: lit(0))
    items = make_basket_rows([1, 2], [3, 4], [2, 1], [3, 4], [3, 4], [1, 3], [1]) + [
        make_sale_row(6, 2, quantity=2)
    ]
    carts = [{"cart_id": cart_id} for cart_id in range(7)]
    columns = ("cart_id", "original_cart_id", "group_size")
    actual = run(audits.resubmitted_carts, *columns, carts=carts, items=items)
    assert actual == [(2, 0, 2), (3, 1, 3), (4, 1, 3)]


def test_sales_detail_drops_only_lines_with_unknown_products(run):
    products = [{"product_id": 1, "category": " Bath", "brand": None, "price": 3}]
    products += [{"product_id": 2}]
    items = [make_sale_row(1, 1, quantity=-1), make_sale_row(1, 9)]
    assert run(reports.items_with_products, products=products, items=items) == [
        (1, 1, 7, "Soap", " Bath", None, 3, -1, 1, None, None)
    ]


def test_strict_sales_excludes_lines_once_for_any_reject_but_not_for_blocking_violations(
    run,
):
    product_overrides = [
        {},
        {"price": -1},
        {"sku": "S"},
        {"sku": "S", "category": "toys"},
    ]
    products = [
        {"product_id": product_id} | overrides
        for product_id, overrides in enumerate(product_overrides, 1)
    ]
    carts = [
        {"cart_id": 1, "total_quantity": 99},
        {"cart_id": 2, "total": -1},
        {"cart_id": 4},
    ]
    items = [
        make_sale_row(1, 1, 1),
        make_sale_row(1, 2, 2, quantity=0),
        make_sale_row(1, 4),
        make_sale_row(1, 9, 500),
    ]
    items += [
        make_sale_row(2, 1, 4),
        make_sale_row(3, 1, 8),
        make_sale_row(4, 1, 16, user_id=8),
    ]
    assert run(
        reports.strict_sales_by_category, products=products, carts=carts, items=items
    ) == [
        ("bath", 1, 1, 0, 1, 4, 30),
        ("toys", 0, 0, 0, 0, 1, 0),
    ]


def test_rollup_distinguishes_null_brand_from_empty_brand_and_subtotal(run):
    products = [{"product_id": 1, "brand": None}, {"product_id": 2, "brand": ""}]
    items = [
        make_sale_row(1, 1),
        make_sale_row(1, 2, 5),
        make_sale_row(2, 2, 6, user_id=8),
        make_sale_row(3, 9, 100),
    ]
    assert run(reports.category_brand_rollup, products=products, items=items) == [
        ("all", None, None, 2, 2, 2, 3, None, 11),
        ("brand", "bath", None, 1, 1, 1, 1, None, None),
        ("brand", "bath", "", 1, 2, 2, 2, None, 11),
        ("category", "bath", None, 2, 2, 2, 3, None, 11),
    ]


def test_sales_by_tag_counts_each_line_once_per_distinct_tag(run):
    tags = ["Été", " été", "eau", " ", 1.0, None]
    records = make_bronze_rows(make_product(1, tags=tags), make_product(2, tags=["x"]))
    assert run(
        reports.sales_by_tag,
        bronze=records,
        items=[make_sale_row(1, 1, 5), make_sale_row(2, 1)],
    ) == [
        ("eau", 1, 2, 2, 5),
        ("x", 1, 0, 0, 0),
        ("été", 1, 2, 2, 5),
    ]


def test_top_five_shares_are_relative_to_category_total(run):
    products = [
        {"product_id": n, "category": "toys" if n == 8 else "bath"} for n in range(1, 9)
    ]
    items = [
        make_sale_row(1, n, net)
        for n, net in enumerate([1, 1, 1, 1, 1, 27, None, -1], 1)
    ]
    columns = ("category", "rang", "product_id", "share_pct")
    assert run(
        reports.top_products_per_category, *columns, products=products, items=items
    ) == [
        ("bath", 1, 6, Decimal("84.38")),
        *(
            ("bath", product_id + 1, product_id, Decimal("3.13"))
            for product_id in range(1, 5)
        ),
        ("toys", 1, 8, None),
    ]


def test_pair_affinity_requires_minimum_support_of_five_carts(run):
    items = make_basket_rows(*[[1, 2, 3]] * 4, [1, 2], *[[1]] * 3, [4], [4])
    assert run(reports.product_pair_affinity, items=items) == [
        (1, 2, 5, 8, 5, 5 / 8, 1, 10 / 8)
    ]


def test_similar_products_require_ten_carts_each_and_20_percent_jaccard_similarity(run):
    items = make_basket_rows(*[[1, 2, 3, 4]] * 9, [1, 2, 4], *[[1, 4]] * 40, [4])
    actual = run(reports.approx_similar_products, items=items)
    assert actual == [(1, 2, 10, 0.2), (1, 4, 50, 50 / 51)]


def test_user_summary_attributes_lines_to_header_user_and_breaks_ties_by_category_name(
    run,
):
    products = [{"product_id": 1}, {"product_id": 2, "category": "Toys"}]
    carts = [{"cart_id": 1, "discounted_total": "0.05"}, {"cart_id": 2}]
    carts += [{"cart_id": 3, "user_id": 8}]
    items = [
        make_sale_row(1, 1),
        make_sale_row(1, 2, user_id=8),
        make_sale_row(1, 9, quantity=5),
        make_sale_row(4, 1, quantity=9),
    ]
    assert run(
        reports.user_purchase_summary, products=products, carts=carts, items=items
    ) == [
        (7, 2, Decimal("0.05"), Decimal("0.03"), 3, "Toys"),
        (8, 1, 0, 0, 0, None),
    ]
