"""Tests for parsing and validating products and carts. The invalid records are synthetic."""

import random
from collections import defaultdict
from decimal import Decimal

from tests.builders import (
    make_bronze_df,
    make_cart,
    make_feed_df,
    make_cart_line,
    make_product,
    make_response,
)
from tests.helpers import values
from tillhouse.feed import bronze, monitoring
from tillhouse.feed.records import explode_merged_items
from tillhouse.quality import diagnostics


def validate_cases(spark, entity, cases):
    parsed_df = bronze.parse_bronze(
        make_bronze_df(spark, entity, [case[0] for case in cases]), entity
    )
    return [row[1:] for row in values(parsed_df, "record_key", "reason", "fields")]


def test_product_is_rejected_with_first_matching_reason(spark):
    cases = [
        (make_product("12", title="", meta="not an object"), None, None),
        (
            '{"id": 1, "title": "a", "category": "b", "price": "x", "price": 2}',
            None,
            None,
        ),
        ('{"id": 1', "not_object", None),
        ([make_product(1)], "not_object", None),
        ("null", "not_object", None),
        (
            make_product(1, stock=2.0, rating=10, title=None),
            "bad_value",
            "rating,stock",
        ),
        (make_product(1, meta={"updatedAt": "soon"}), "bad_value", "meta.updatedAt"),
        (
            {"ID": 1, "title": "a", "category": None},
            "missing_required",
            "category,id,price",
        ),
    ]
    assert validate_cases(spark, "products", cases) == [case[1:] for case in cases]


def test_entire_cart_is_rejected_when_any_line_is_invalid(spark):
    def make_cart_with(*lines):
        return make_cart(1, products=list(lines))

    cases = [
        ({"id": 1, "userId": 2}, None, None),
        (make_cart_with(), None, None),
        (make_cart_with({"id": 5, "quantity": 1}, {"id": 5, "price": 2}), None, None),
        (make_cart(1, products=None), "not_array", "products"),
        (make_cart("x", products=make_cart_line(5)), "not_array", "products"),
        (
            make_cart_with(make_cart_line(5, 1.5), make_cart_line(6, 2.5))
            | {"id": "x"},
            "bad_value",
            "id,products.quantity",
        ),
        (
            make_cart_with(make_cart_line(5, 2**31 - 1, 0), make_cart_line(5, 1, 0)),
            "bad_value",
            "products.quantity",
        ),
        (
            make_cart_with(make_cart_line(5, total=9e9), make_cart_line(5, total=9e9)),
            "bad_value",
            "products.total",
        ),
        (
            make_cart_with(make_cart_line(5), make_cart_line(5, discountedTotal="?")),
            "bad_value",
            "products.discountedTotal",
        ),
        (
            make_cart_with(make_cart_line(5), {"id": 6, "quantity": 1}),
            "missing_required",
            "products.price",
        ),
        (
            make_cart_with(None),
            "missing_required",
            "products.id,products.price,products.quantity",
        ),
        ({"id": 1}, "missing_required", "userId"),
    ]
    assert validate_cases(spark, "carts", cases) == [case[1:] for case in cases]


def test_deduplicates_by_payload_id_keeping_highest_loadable_bronze_key(spark):
    payloads = [
        make_product(9, price=1),
        make_product(9, price=2),
        make_product(9, price="free"),
    ]
    current_df = bronze.get_current_products(
        make_bronze_df(spark, "products", payloads), "price"
    )
    assert values(current_df) == [(9, 2)]


def test_lines_are_rounded_to_cents_before_duplicates_are_summed(spark):
    payloads = [
        make_cart(1, make_cart_line(5, total=1.005), make_cart_line(5, total=1.005))
    ]
    items_df = explode_merged_items(
        bronze.get_current_carts(make_bronze_df(spark, "carts", payloads), "items")
    )
    assert values(items_df, "quantity", "line_total") == [(2, Decimal("2.02"))]


def test_merged_lines_match_brute_force_including_very_large_cart(spark):
    rng = random.Random(2)

    def make_random_line(num_products):
        base_line = make_cart_line(
            rng.randrange(num_products), rng.randint(-2, 9), rng.randint(1, 5)
        )
        total, discount = rng.choices([None, 0, 3, 8], k=2)
        return base_line | {"total": total, "discountPercentage": discount}

    cart_sizes = [*range(12), 20_000]
    carts = [
        make_cart(n, products=[make_random_line(n // 2 + 1) for _ in range(n)])
        for n in cart_sizes
    ]
    groups = defaultdict(lambda: defaultdict(list))
    for cart in carts:
        for line in cart["products"]:
            for name, value in line.items():
                if value is not None:
                    groups[cart["id"], line["id"]][name].append(value)
    expected = [
        (
            *key,
            sum(group["quantity"]),
            min(group["price"]),
            min(group["discountPercentage"], default=None),
            sum(group["total"]) if group["total"] else None,
            sum(group["discountedTotal"]),
        )
        for key, group in sorted(groups.items())
    ]
    merged_df = explode_merged_items(
        bronze.get_current_carts(make_bronze_df(spark, "carts", carts), "items")
    )
    assert values(merged_df) == expected


def test_duplicate_lines_are_classified_by_kind(spark):
    lines = [
        make_cart_line(1, 2),
        make_cart_line(2, 3),
        make_cart_line(3),
        make_cart_line(1, 2),
        make_cart_line(2, 1),
        make_cart_line(3, price=12),
        make_cart_line(4),
    ]
    duplicates_df = diagnostics.find_repeated_lines(
        make_bronze_df(spark, "carts", [make_cart(9, *lines)])
    )
    assert values(duplicates_df, "product_id", "kind", "quantity", "quantity_lost") == [
        (1, "identical", 4, 2),
        (2, "split", 4, 1),
        (3, "price_conflict", 2, 1),
    ]


def test_schema_drift_counts_values_at_any_nesting_depth(spark):
    nested_array = True
    for _ in range(20):
        nested_array = [nested_array]
    first_record = {
        "id": 1,
        "a.b": 1,
        "a": {"b": 2},
        "": {"x y": None},
        "tags": ["new", 3, "new", {}],
    }
    feed_df = make_feed_df(
        spark,
        make_response(1, "products", [first_record, {"no id": 1}, {"id": 1}]),
        make_response(2, "products", [{"id": 2, "deep": nested_array}], run_id="day-2"),
    )
    drift_df = monitoring.detect_schema_drift(feed_df)
    actual = {row[:3]: row[3:] for row in values(drift_df.drop("entity"))}

    assert {
        key[1:]: counts[:2] for key, counts in actual.items() if key[0] == "day-1"
    } == {
        ("id", "number"): (2, 2),
        ("a", "object"): (1, 1),
        ("a.b", "number"): (2, 1),
        ("", "object"): (1, 1),
        (".x y", "null"): (1, 1),
        ("tags", "array"): (1, 1),
        ("tags[]", "string"): (2, 1),
        ("tags[]", "number"): (1, 1),
        ("tags[]", "object"): (1, 1),
    }
    assert actual["day-2", "id", "number"] == (1, 1, "day-1")
    assert actual["day-2", "deep" + "[]" * 20, "boolean"] == (1, 1, "day-2")
