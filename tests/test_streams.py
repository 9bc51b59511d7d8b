"""Test that streaming output is independent of arrival order, batching and crashes."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOW,
    make_arrow_table,
    make_cart,
    make_cart_line,
    make_product,
    make_response,
    make_table_df,
)
from tests.helpers import assert_same_rows, computed_ahead, values
from tillhouse.cli import STREAMS
from tillhouse.quality.policy import DEFAULT_POLICY
from tillhouse.queries import streams
from tillhouse.queries.sql import get_duckdb_sql
from tillhouse.session import run_concurrently
from tillhouse.sources.folder import TableFolder, stream_parquet
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import checks, monitors, prices, sales
from tillhouse.streaming.open_violations import OPEN_VIOLATIONS
from tillhouse.tables import (
    BRONZE_CARTS,
    FEED_PAYLOADS,
    FEED_REJECTS,
    GOLD_HISTORY,
    GOLD_TABLES,
    IDS_PER_BLOCK,
    QUALITY_CHECK_LOG,
    SILVER_PRODUCTS,
    SILVER_TABLES,
    UNLOADABLE_DELIVERIES,
)

OUTPUT_TABLES = {
    "bronze-carts": BRONZE_CARTS,
    "silver-products": SILVER_PRODUCTS,
    "category-sales": sales.LIVE_SALES,
    "cart-checks": checks.CART_CHECK_LOG,
    "orphan-lines": checks.UNCOVERED_LINES,
    "price-changes": prices.PRICE_CHANGES,
    "feed-health": monitors.FEED_HEALTH,
    "gate-alerts": monitors.GATE_ALERTS,
}


class FileStreamHarness:
    """Write input files to a source directory and restart the stream to process each one."""

    def __init__(self, folder: Path, warehouse, name: str):
        self.folder = folder / name
        self.warehouse = warehouse
        self.name = name
        self.source = QUALITY_CHECK_LOG if name == "gate-alerts" else FEED_PAYLOADS
        self.folder.mkdir()

    def job_after(self, arrow_table):
        pq.write_table(
            arrow_table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )
        stream_df = stream_parquet(self.warehouse.spark, self.source, str(self.folder))
        return STREAMS[self.name](self.warehouse, stream_df, DEFAULT_POLICY)

    def deliver(self, *responses):
        self.job_after(make_arrow_table(FEED_PAYLOADS, list(responses))).catch_up(NOW)


def after_a_rough_ride(data: TableFolder, folder: Path, name: str):
    """Return a stream's output after two shuffled, overlapping batches.

    The second batch is replayed after a simulated crash, so it is applied twice.
    """
    warehouse = data.working_copy(BRONZE_CARTS, SILVER_PRODUCTS)
    harness = FileStreamHarness(folder, warehouse, name)
    source_rows = pq.read_table(data.path(harness.source))
    indices = random.Random(8).sample(range(len(source_rows)), len(source_rows))
    harness.job_after(source_rows.take(indices[: len(indices) * 3 // 5])).catch_up(NOW)
    job = harness.job_after(source_rows.take(indices[len(indices) * 2 // 5 :]))

    def crash_before_checkpoint(batch_df, run):
        job.apply(batch_df, run)
        raise ConnectionError("the cluster is gone")

    with pytest.raises(StreamingQueryException, match="the cluster is gone"):
        replace(job, apply=crash_before_checkpoint).catch_up(NOW)
    job.catch_up(NOW)
    return (
        warehouse.read(OUTPUT_TABLES[name])
        .select(*OUTPUT_TABLES[name].columns)
        .toArrow()
    )


@pytest.fixture(scope="module")
def results(spark, sample, tmp_path_factory, request):
    run_scenario = partial(
        after_a_rough_ride, TableFolder(spark, sample), tmp_path_factory.mktemp("in")
    )
    with computed_ahead(
        request, test_order_repeats_and_crashes_change_nothing, run_scenario
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_order_repeats_and_crashes_change_nothing(results, duck, name):
    expected = duck.sql(get_duckdb_sql(f"stream_{name.replace('-', '_')}"))
    assert_same_rows(results[name].result(), expected.to_arrow_table())


def test_emptied_cart_stays_retracted_without_rewriting_other_partitions(
    spark, warehouse, tmp_path
):
    products = [{"product_id": 1}, {"product_id": 2, "category": "toys"}]
    warehouse.replace(SILVER_PRODUCTS, make_table_df(spark, SILVER_PRODUCTS, products))
    harness = FileStreamHarness(tmp_path, warehouse, "category-sales")
    carts = [
        make_cart(1, make_cart_line(1), make_cart_line(2)),
        make_cart(IDS_PER_BLOCK, make_cart_line(1, 3)),
    ]
    harness.deliver(make_response(1, "carts", carts))
    other_partition_files = warehouse.read(sales.CART_CONTRIBUTIONS, ["1"]).inputFiles()

    harness.deliver(make_response(3, "carts", [make_cart(1)], hours=2))
    harness.deliver(
        make_response(2, "carts", [make_cart(1, make_cart_line(2, 5))], hours=1)
    )
    assert values(warehouse.read(sales.LIVE_SALES)) == [("bath", 1, 3, 30, 30)]
    assert (
        warehouse.read(sales.CART_CONTRIBUTIONS, ["1"]).inputFiles()
        == other_partition_files
    )


def test_late_product_matches_lines_within_inclusive_window_bounds(warehouse, tmp_path):
    harness = FileStreamHarness(tmp_path, warehouse, "orphan-lines")
    before_midnight, after_midnight = 18.5, 19.5
    harness.deliver(
        make_response(
            8,
            "carts",
            [make_cart(1, make_cart_line(1), make_cart_line(2))],
            hours=after_midnight,
        ),
        make_response(
            9,
            "carts",
            [make_cart(2, make_cart_line(3), make_cart_line(4))],
            hours=before_midnight,
        ),
    )
    assert warehouse.read(checks.UNCOVERED_LINES).count() == 4

    earliest = after_midnight - 26
    latest = before_midnight + 2
    hour_offsets = [earliest, earliest - 0.01, latest, latest + 0.01]
    harness.deliver(
        *(
            make_response(n, "products", [make_product(n)], hours)
            for n, hours in enumerate(hour_offsets, 1)
        )
    )
    assert values(warehouse.read(checks.UNCOVERED_LINES), "product_id") == [(2,), (4,)]


def test_late_price_corrects_adjacent_change_events(warehouse, tmp_path):
    def make_daily_response(day, *products):
        return make_response(day, "products", products, hours=24 * day)

    harness = FileStreamHarness(tmp_path, warehouse, "price-changes")
    harness.deliver(
        make_daily_response(1, make_product(1), make_product(2)),
        make_daily_response(5, make_product(1, price=12), make_product(2, price=9)),
    )
    harness.deliver(make_daily_response(3, make_product(1, price=12)))
    columns = ("product_id", "payload_id", "old_price", "new_price")
    assert values(warehouse.read(prices.PRICE_CHANGES), *columns) == [
        (1, 3, 10, 12),
        (2, 5, 10, 9),
    ]


def test_gold_publish_is_blocked_until_invalid_batch_is_corrected(warehouse, tmp_path):
    harness = FileStreamHarness(tmp_path, warehouse, "gated-publish")
    invalid_response = make_response(
        3, "carts", [make_cart(2, make_cart_line(1, 2), total=99)], hours=1
    )
    harness.deliver(
        make_response(1, "products", [make_product(1)]),
        make_response(2, "carts", [make_cart(1, make_cart_line(1))]),
    )
    harness.deliver(invalid_response)
    harness.deliver(
        make_response(4, "carts", [make_cart(2, make_cart_line(1, 2))], hours=2),
        invalid_response,
    )

    first_run_id, second_run_id, third_run_id = (
        f"gated_publish-{batch_id:09}" for batch_id in range(3)
    )
    assert values(warehouse.read(GOLD_HISTORY)) == [
        (first_run_id, first_run_id, 10),
        (second_run_id, first_run_id, 10),
        (third_run_id, third_run_id, 30),
    ]


def test_gated_stream_publishes_sample_if_and_only_if_quality_gates_pass(spark, sample):
    rows = streams.stream_gated_publish(spark, sample).collect()
    assert len(rows) == 3 and all(
        row.total_rows == row.upserted_rows > 0 for row in rows
    )
    passed = all(row.verdict == "passed" for row in rows)
    assert {row.gold_run_id for row in rows} == {rows[0].run_id if passed else None}


def test_silver_and_gold_are_independent_of_batching_and_arrival_order(spark, tmp_path):
    # A cart drops a line and a product changes category, then both receive unloadable updates.
    batches = [
        [
            make_response(
                1, "products", [make_product(1), make_product(2, category="toys")]
            ),
            make_response(
                2, "carts", [make_cart(1, make_cart_line(1), make_cart_line(2))]
            ),
        ],
        [
            make_response(
                3, "products", [make_product(1, category="beauty", price=12)], hours=1
            ),
            make_response(
                4,
                "carts",
                [
                    make_cart(1, make_cart_line(1, 2)),
                    make_cart(2, make_cart_line(2, 4)),
                ],
                hours=1,
            ),
            make_response(5, "products", [make_product(1, stock=1.5)], hours=2),
            make_response(6, "carts", [make_cart(1, userId=None)], hours=2),
        ],
    ]

    def run_scenario(name, input_batches):
        (tmp_path / name).mkdir()
        warehouse = Warehouse(spark, str(tmp_path / name / "warehouse"))
        harness = FileStreamHarness(tmp_path / name, warehouse, "gated-publish")
        for responses in input_batches:
            harness.deliver(*responses)
        return [
            values(warehouse.read(table)) for table in (*GOLD_TABLES, *SILVER_TABLES)
        ]

    scenarios = {
        "one": [batches[0] + batches[1]],
        "several": batches,
        "reverse": batches[::-1],
    }
    single_batch, multi_batch, reverse_order = run_concurrently(
        spark, *(partial(run_scenario, *scenario) for scenario in scenarios.items())
    )
    assert single_batch == multi_batch == reverse_order
    assert [(row[0], row[5]) for row in single_batch[0]] == [("bath", 20), ("toys", 40)]


def test_violation_is_logged_once_and_stays_open_until_resolved(warehouse, tmp_path):
    harness = FileStreamHarness(tmp_path, warehouse, "gated-publish")
    harness.deliver(
        make_response(1, "products", [make_product(1)]),
        make_response(2, "carts", [make_cart(1, make_cart_line(2))]),
    )
    first_partition_files = warehouse.read(OPEN_VIOLATIONS, ["0"]).inputFiles()
    harness.deliver(
        make_response(3, "carts", [make_cart(IDS_PER_BLOCK, make_cart_line(1))])
    )
    assert (
        first_partition_files
        and warehouse.read(OPEN_VIOLATIONS, ["0"]).inputFiles() == first_partition_files
    )
    harness.deliver(make_response(4, "products", [make_product(2)]))

    assert values(warehouse.read(QUALITY_CHECK_LOG), "rule_name") == [
        ("items_product_fk",)
    ]
    assert values(warehouse.read(GOLD_HISTORY), "gold_ca_net") == [
        (None,),
        (None,),
        (20,),
    ]


def test_product_stream_deduplicates_rejected_records_after_crash(warehouse, tmp_path):
    # The HTML body is synthetic test data.
    responses = [make_response(1, "products", body="<html>")]
    responses += [
        make_response(
            2, "products", [make_product(1), make_product(2, stock=1.5), None]
        )
    ] * 2
    job = FileStreamHarness(tmp_path, warehouse, "silver-products").job_after(
        make_arrow_table(FEED_PAYLOADS, responses)
    )

    def crash_before_checkpoint(batch_df, run):
        job.apply(batch_df, run)
        raise ConnectionError("the cluster is gone")

    with pytest.raises(StreamingQueryException, match="the cluster is gone"):
        replace(job, apply=crash_before_checkpoint).catch_up(NOW)
    job.catch_up(NOW)

    reject_columns = ("payload_id", "record_no", "reason")
    rejected_rows = values(warehouse.read(FEED_REJECTS), *reject_columns)
    assert rejected_rows == [(1, None, "malformed"), (2, 3, "no_id")]
    unloadable_rows = values(
        warehouse.read(UNLOADABLE_DELIVERIES), *reject_columns, "fields"
    )
    assert unloadable_rows == [(2, 2, "bad_value", "stock")]


def test_in_order_prices_do_not_read_earlier_partitions(
    warehouse, tmp_path, monkeypatch
):
    harness = FileStreamHarness(tmp_path, warehouse, "price-changes")
    harness.deliver(make_response(1, "products", [make_product(1)]))
    first_day_partitions = warehouse.parts(prices.DELIVERED_PRICES)
    original_read = warehouse.read

    def guarded_read(table, parts=None):
        assert table != prices.DELIVERED_PRICES or first_day_partitions.isdisjoint(
            parts
        )
        return original_read(table, parts)

    monkeypatch.setattr(warehouse, "read", guarded_read)
    harness.deliver(
        *[make_response(2, "products", [make_product(1, price=12)], hours=24)] * 2
    )
    assert values(original_read(prices.PRICE_CHANGES), "old_price", "new_price") == [
        (10, 12)
    ]


def test_unbounded_state_uses_rocksdb_state_store(spark, warehouse, tmp_path):
    FileStreamHarness(tmp_path, warehouse, "feed-health").deliver(
        make_response(1, "carts")
    )
    assert (
        "RocksDB"
        in Path(warehouse.root, "checkpoints/feed_health/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
