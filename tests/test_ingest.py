"""Tests for ingesting API responses into bronze. The malformed response bodies are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.builders import (
    NOW,
    RUN,
    make_feed_df,
    make_product,
    make_response,
    write_table,
)
from tests.helpers import values
from tillhouse.feed import monitoring
from tillhouse.feed.payloads import build_validation_report
from tillhouse.plans import silver
from tillhouse.plans.ingest import IngestReport, ingest, land
from tillhouse.quality.gate import QualityGateError
from tillhouse.queries.feed import scan_envelopes
from tillhouse.run import RunContext
from tillhouse.sources import envelopes
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRONZE_PRODUCTS,
    FEED_PAYLOADS,
    FEED_REJECTS,
    SILVER_PRODUCTS,
)


def test_validation_assigns_first_matching_status(spark):
    cases = [
        (None, None, "http_error", None),
        (400, '{"carts": []}', "http_error", None),
        (200, None, "blank", None),
        (200, " \t\r\n", "blank", None),
        (200, "\f", "malformed", None),
        (200, '{"carts": []} <html>', "malformed", None),
        (200, '[{"carts": []}]', "no_array", None),
        (200, '{"Carts": [], "products": []}', "no_array", None),
        (200, '{"carts": [], "carts": null}', "no_array", None),
        (200, "null", "no_array", None),
        (399, '{"carts": []}', "ok", 0),
        (200, '\n{"\\u0063arts": [null, 1, {}]}\n', "ok", 3),
    ]
    rows = [
        make_response(n, "carts", http_status=c[0], body=c[1])
        for n, c in enumerate(cases)
    ]
    report = build_validation_report(make_feed_df(spark, *rows, *rows))
    assert values(report, "payload_id", "status", "elements") == [
        (payload_id, *case[2:]) for payload_id, case in enumerate(cases)
    ]


def test_land_stores_latest_valid_attempt_verbatim_and_overwrites_only_its_run(
    spark, warehouse
):
    special_chars_run_id = 'manual__2024-12-24T05:00:00+00:00/é %20,"envelope":{*}'
    body = '\r\n {"carts": [\n"🌿"\n],"envelope": 1}\n'
    first_feed = make_feed_df(
        spark,
        make_response(1, "carts", page_no=1, run_id=special_chars_run_id),
        make_response(2, "carts", page_no=1, run_id=special_chars_run_id, body=body),
        make_response(2, "carts", page_no=1, run_id=special_chars_run_id, body=body),
        make_response(
            3, "carts", page_no=1, run_id=special_chars_run_id, hours=1, http_status=503
        ),
        make_response(4, "carts", run_id=""),
        make_response(5, "products", run_id=special_chars_run_id),
    )
    land(warehouse, "carts", first_feed)
    land(warehouse, "products", first_feed)
    landing = land(
        warehouse, "carts", make_feed_df(spark, make_response(6, "carts", run_id=""))
    )

    assert values(landing.bodies(), "run_id", "payload_id", "tries", "body") == [
        ("", 6, 1, '{"carts": []}'),
        (special_chars_run_id, 2, 3, body),
    ]
    assert values(landing.elements([special_chars_run_id]), "content") == [('"🌿"',)]


def test_landed_bodies_are_compressed(spark, warehouse):
    page = make_response(
        1, "products", [make_product(product_id) for product_id in range(300)]
    )
    landing = land(warehouse, "products", make_feed_df(spark, page))
    bytes_on_disk = sum(
        path.stat().st_size for path in Path(warehouse.root).rglob("part-*")
    )
    assert 0 < bytes_on_disk < len(page["body"]) / 4
    assert values(landing.bodies(), "body") == [(page["body"],)]


def test_scan_envelopes_returns_elements_of_any_json_type_verbatim(spark, tmp_path):
    elements = [
        ('{"id": "12", "stock": 2.0,\n "x": null, "x": 1.00000000000000000001}', 12, 3),
        (json.dumps('{"id": 5}'), None, None),
        (None, None, None),
        ("1.50", None, None),
        ('[{"id": 5}]', None, None),
        ('{"id": 2.0}', None, 1),
        ("{}", None, 0),
    ]
    array = ", ".join(text or "null" for text, _, _ in elements)
    body = f'{{"carts": "unrelated", "products": 1, "products": [{array}]}}'
    write_table(tmp_path, FEED_PAYLOADS, [make_response(1, "products", body=body)])
    scanned_df = scan_envelopes(spark, str(tmp_path))
    assert values(scanned_df, "record_no", "content", "record_id", "members") == [
        (record_no, *element) for record_no, element in enumerate(elements, start=1)
    ]


def test_read_elements_raises_when_entity_array_is_missing(spark, tmp_path):
    (tmp_path / "part-0").write_text(
        '{"origin": {"payload_id": 1}, "envelope": {"carts": []}}'
    )
    with pytest.raises(Exception, match="no products array in an envelope of .*part-0"):
        envelopes.read_elements(spark, [str(tmp_path)], "products").collect()


def test_bronze_upsert_keeps_latest_record_and_original_load_time(spark, warehouse):
    first_feed = make_feed_df(
        spark,
        make_response(
            1,
            "products",
            [
                make_product(1),
                make_product(2),
                None,
                {"id": "x"},
                make_product(1, price=2),
            ],
        ),
        make_response(2, "products", body="<html>"),
    )
    assert ingest(warehouse, "products", first_feed, RUN) == IngestReport(
        "products", 3, 2
    )
    second_feed = make_feed_df(
        spark, make_response(3, "products", [{"id": 2}, {"id": 3}], run_id="day-2")
    )
    ingest(
        warehouse, "products", second_feed, RunContext("run-2", NOW + timedelta(days=1))
    )

    assert values(
        warehouse.read(BRONZE_PRODUCTS), "product_id", "content", "loaded_at"
    ) == [
        (1, json.dumps(make_product(1, price=2)), datetime(2025, 1, 1)),
        (2, '{"id": 2}', datetime(2025, 1, 1)),
        (3, '{"id": 3}', datetime(2025, 1, 2)),
    ]
    assert values(
        warehouse.read(FEED_REJECTS), "payload_id", "record_no", "reason", "content"
    ) == [
        (1, 3, "no_id", None),
        (1, 4, "no_id", '{"id": "x"}'),
        (2, None, "malformed", "<html>"),
    ]


def test_volume_check_allows_up_to_50_percent_drift_and_rejects_empty_extract(spark):
    def make_daily_responses(day, num_products, num_carts):
        return [
            make_response(
                2 * day, "products", [{"id": 1}] * num_products, run_id=f"day-{day}"
            ),
            make_response(
                2 * day + 1, "carts", [{"id": 1}] * num_carts, run_id=f"day-{day}"
            ),
        ]

    monitoring.require_volume(
        make_feed_df(
            spark,
            *make_daily_responses(1, 0, 0),
            *make_daily_responses(2, 4, 4),
            *make_daily_responses(3, 2, 6),
        )
    )
    with pytest.raises(
        QualityGateError, match="carts: drift, 7 records after 4; products: empty"
    ):
        monitoring.require_volume(
            make_feed_df(
                spark, *make_daily_responses(1, 4, 4), *make_daily_responses(2, 0, 7)
            )
        )


def test_replaying_earlier_run_preserves_newer_records_and_adds_missing_ones(
    spark, warehouse
):
    first_response = make_response(1, "products", [make_product(1), make_product(2)])
    second_response = make_response(
        2, "products", [make_product(1, price=12)], run_id="day-2"
    )
    refetched_response = make_response(
        3, "products", [make_product(2, price=3), make_product(3)], hours=50
    )
    for responses in (
        [first_response],
        [second_response],
        [first_response, refetched_response],
    ):
        ingest(warehouse, "products", make_feed_df(spark, *responses), RUN)
    bronze_rows = values(warehouse.read(BRONZE_PRODUCTS), "product_id", "payload_id")
    assert bronze_rows == [(1, 2), (2, 3), (3, 3)]


def make_page_with_member(payload_id: int, member: str) -> dict:
    element = json.dumps(make_product(payload_id))[:-1] + f", {member}}}"
    return make_response(payload_id, "products", body=f'{{"products": [{element}]}}')


def test_huge_strings_long_numbers_and_deep_nesting_load_into_silver(spark, warehouse):
    feed = make_feed_df(
        spark,
        make_page_with_member(1, f'"description": "{"x" * 21_000_000}"'),
        make_page_with_member(2, f'"weight": {"9" * 1001}, "sku": 1.10'),
        make_page_with_member(3, f'"tags": {"[" * 1100}{"]" * 1100}'),
    )
    assert values(build_validation_report(feed), "status") == [("ok",)] * 3
    ingest(warehouse, "products", feed, RUN)
    silver.load(warehouse, "products", RUN)
    silver_rows = values(warehouse.read(SILVER_PRODUCTS), "product_id", "sku")
    assert silver_rows == [(1, None), (2, "1.10"), (3, None)]


@pytest.mark.parametrize(
    "member",
    [f'"{"n" * 50_001}": 1', f'"tags": {"[" * 9000}{"]" * 9000}'],
    ids=["name", "depth"],
)
def test_json_exceeding_parser_limits_fails_job_unless_truncated(spark, member):
    page = make_page_with_member(77, member)
    with pytest.raises(Exception, match="payload 77 holds JSON too large or too deep"):
        build_validation_report(make_feed_df(spark, page)).collect()
    truncated_feed = make_feed_df(spark, page | {"body": page["body"][:-1]})
    assert values(build_validation_report(truncated_feed), "status") == [("malformed",)]


def test_landed_elements_are_fully_cached_before_upserts(spark, tmp_path):
    def get_fully_cached_rdd_ids():
        spark_context = spark.sparkContext._jsc.sc()
        spark_context.listenerBus().waitUntilEmpty()
        rdd_infos = [
            info
            for info in spark_context.getRDDStorageInfo()
            if "record_no" in info.name()
        ]
        return {
            info.id()
            for info in rdd_infos
            if info.numCachedPartitions() == info.numPartitions()
        }

    class CacheCheckingWarehouse(Warehouse):
        def upsert(self, *args, **kwargs):
            assert get_fully_cached_rdd_ids() - cached_ids_before
            super().upsert(*args, **kwargs)

    cached_ids_before = get_fully_cached_rdd_ids()
    feed = make_feed_df(spark, make_response(1, "products", [make_product(1), None]))
    report = ingest(CacheCheckingWarehouse(spark, str(tmp_path)), "products", feed, RUN)
    assert report == IngestReport("products", 1, 1)
