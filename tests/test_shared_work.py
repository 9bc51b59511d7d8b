"""Tests that jobs minimize scans of their large inputs. Malformed response bodies are synthetic."""

from collections import Counter

import pytest

from tests.builders import (
    NOW,
    RUN,
    make_cart,
    make_feed_df,
    make_cart_line,
    make_product,
    make_response,
    write_table,
)
from tests.helpers import plans_run, values
from tillhouse.feed.monitoring import ExtractVolumeError
from tillhouse.plans import daily, gold, guarded
from tillhouse.plans.backfill import backfill
from tillhouse.plans.ingest import IngestReport, ingest
from tillhouse.plans.silver import check_silver
from tillhouse.quality.rulebook import RULES
from tillhouse.quality.rules import VIOLATION_COLUMNS, check_rules
from tillhouse.run import RunContext
from tillhouse.sources.folder import TableFolder
from tillhouse.tables import (
    BRONZE_PRODUCTS,
    EXTRACT_VOLUMES,
    FEED_PAYLOADS,
    FEED_REJECTS,
    QUALITY_CHECK_LOG,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
)

# Covers a retried page, a duplicate row, a duplicate id, records without an id and rejected responses.
EDGE_CASE_FEED = [
    make_response(1, "products", [make_product(9)], page_no=2),
    *[
        make_response(
            2,
            "products",
            [make_product(1), None, make_product(None), make_product(1)],
            hours=1,
        )
    ]
    * 2,
    make_response(3, "products", [make_product(2)], page_no=None),
    make_response(4, "products", body=None),
    make_response(5, "products", body='{"products": ['),
    make_response(6, "products", [make_product(8)], http_status=None),
    make_response(7, "products"),
    make_response(8, None, [make_product(7)]),
]


def assert_edge_case_feed_ingested(warehouse):
    bronze_rows = values(
        warehouse.read(BRONZE_PRODUCTS), "product_id", "payload_id", "record_no"
    )
    assert bronze_rows == [(1, 2, 4), (2, 3, 1)]
    assert values(
        warehouse.read(FEED_REJECTS), "payload_id", "record_no", "reason"
    ) == [
        (2, 2, "no_id"),
        (2, 3, "no_id"),
        (4, None, "blank"),
        (5, None, "malformed"),
        (6, None, "http_error"),
    ]


def count_plans_containing(plans, text):
    return sum(text in plan for plan in plans)


def line_scans(plan):
    return plan.count("silver_cart_items.parquet")


def test_ingestion_scans_and_validates_feed_once(spark, warehouse, tmp_path):
    payloads_df = spark.read.parquet(
        write_table(tmp_path, FEED_PAYLOADS, EDGE_CASE_FEED)
    )
    with plans_run(spark) as plans:
        assert ingest(warehouse, "products", payloads_df, RUN) == IngestReport(
            "products", 3, 2
        )

    assert ingest(warehouse, "products", make_feed_df(spark), RUN) == IngestReport(
        "products", 0, 0
    )
    assert_edge_case_feed_ingested(warehouse)
    assert (
        count_plans_containing(plans, "feed_payloads.parquet")
        == count_plans_containing(plans, "parseJson")
        == 1
    )


def test_volume_check_and_ingestion_share_one_scan(spark, warehouse, tmp_path):
    payloads_df = spark.read.parquet(
        write_table(tmp_path, FEED_PAYLOADS, EDGE_CASE_FEED)
    )
    with plans_run(spark) as plans, pytest.raises(
        ExtractVolumeError, match="carts: empty"
    ):
        guarded.run_guarded(warehouse, payloads_df, RunContext("day-1", NOW))

    volumes = values(warehouse.read(EXTRACT_VOLUMES), "entity", "records", "verdict")
    assert volumes == [("carts", 0, "empty"), ("products", 3, "passed")]
    assert_edge_case_feed_ingested(warehouse)
    assert (
        count_plans_containing(plans, "feed_payloads.parquet")
        == count_plans_containing(plans, "parseJson")
        == 1
    )


@pytest.mark.parametrize(("broadcast_limit", "scans"), [("10m", 1), ("-1", 3)])
def test_line_rules_share_one_scan_unless_shuffle_is_required(
    spark, tmp_path, setting, broadcast_limit, scans
):
    # Covers duplicate headers, a duplicate line, a cart without a header, unknown products and null keys.
    carts = [(1, 8), (1, 8), (1, 9), (2, 7), (4, None), (None, 7)]
    items = [
        (1, 5, 0),
        (1, 5, 0),
        (1, 1, 1),
        (2, 1, 0),
        (3, 1, 1),
        (4, None, 0),
        (None, 6, 1),
    ]
    columns = ("cart_id", "product_id", "quantity")
    write_table(
        tmp_path, SILVER_PRODUCTS, [{"product_id": key} for key in (1, 1, None)]
    )
    write_table(
        tmp_path,
        SILVER_CARTS,
        [{"cart_id": key, "user_id": user_id} for key, user_id in carts],
    )
    write_table(
        tmp_path,
        SILVER_CART_ITEMS,
        [dict(zip(columns, row, strict=True)) for row in items],
    )
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    data = TableFolder(spark, tmp_path)
    warehouse = data.working_copy(*SILVER_TABLES)
    with plans_run(spark) as plans:
        check_silver(warehouse, RUN)

    violations = values(warehouse.read(QUALITY_CHECK_LOG), *VIOLATION_COLUMNS)
    assert violations == values(
        check_rules(RULES, data.silver, RUN), *VIOLATION_COLUMNS
    )
    assert Counter(rule_name for rule_name, *_ in violations) == {
        "items_cart_fk": 2,
        "items_domain_valid": 4,
        "items_product_fk": 3,
        "items_user_matches_cart": 9,
    }
    [validation_plan] = [plan for plan in plans if "items_domain_valid" in plan]
    assert line_scans(validation_plan) == scans


def test_shared_scan_reports_no_line_violations_for_empty_table(warehouse):
    check_silver(warehouse, RUN)
    violations = values(warehouse.read(QUALITY_CHECK_LOG), "rule_name")
    assert violations == [("carts_not_empty",), ("products_not_empty",)]


def test_gold_tables_share_per_product_aggregation(spark, tmp_path):
    # Covers a duplicate line, a duplicate product, an unknown product, a null amount and null keys.
    items = [(1, 1, 5), (1, 1, 5), (2, 2, None), (2, 9, 7), (3, None, 2), (None, 1, 3)]
    columns = ("cart_id", "product_id", "line_discounted_total")
    write_table(
        tmp_path, SILVER_PRODUCTS, [{"product_id": key} for key in (1, 2, 2, None)]
    )
    write_table(
        tmp_path,
        SILVER_CART_ITEMS,
        [dict(zip(columns, row, strict=True)) for row in items],
    )
    data = TableFolder(spark, tmp_path)
    warehouse = data.working_copy(SILVER_PRODUCTS, SILVER_CART_ITEMS)
    with plans_run(spark) as plans:
        gold.publish_gold(warehouse, RUN)

    for table, build_table in gold.GOLD_TABLE_BUILDERS.items():
        expected = values(build_table(data.silver.items, data.silver.products))
        assert (
            expected and values(warehouse.read(table).drop("computed_at")) == expected
        )
    assert sum(map(line_scans, plans)) == 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_backfill_shares_cart_line_scans(spark, warehouse, setting, broadcast_limit):
    # Day 1 has no net amount, product 2 arrives a day late, product 9 never arrives, and one response is duplicated.
    null_net_cart = make_cart(10, make_cart_line(1)) | {
        "products": [make_cart_line(1, discountedTotal=None)]
    }
    valid_carts = [make_cart(cart_id, make_cart_line(1)) for cart_id in range(100, 160)]
    unmatched_cart = make_cart(
        11, make_cart_line(2, discountedTotal=11), make_cart_line(9)
    )
    feed_df = make_feed_df(
        spark,
        make_response(1, "products", [make_product(1)]),
        make_response(2, "carts", [null_net_cart]),
        *[
            make_response(
                3, "carts", [*valid_carts, unmatched_cart, None], run_id="day-2"
            )
        ]
        * 2,
        make_response(4, "products", [make_product(2)], run_id="day-3"),
        make_response(
            5, "carts", [make_cart(100, make_cart_line(1, 3))], run_id="day-3"
        ),
    )
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    with plans_run(spark) as plans:
        backfill(warehouse, feed_df, NOW)

    history_df = daily.get_run_history(warehouse).filter(
        "target_table = 'silver_cart_items'"
    )
    assert values(history_df, "gold_run_id", "total_rows", "rejets", "gold_ca_net") == [
        ("day-1", 1, 0, None),
        ("day-2", 63, 3, 600),
        ("day-3", 63, 2, 631),
    ]
    [aggregation_plan] = [
        plan
        for plan in plans
        if "struct<product_id:bigint,line_discounted_total" in plan
    ]
    assert "AS total_rows" in aggregation_plan and "AS net" in aggregation_plan
    [validation_plan] = [plan for plan in plans if "items_domain_valid" in plan]
    assert ("is_late" in validation_plan) == (broadcast_limit == "-1")
