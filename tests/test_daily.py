"""End-to-end pipeline tests on three days of shop data, with hand-calculated gold metrics."""

import json
import shutil
from decimal import Decimal

import pytest

from tests.builders import (
    NOW,
    make_cart,
    make_feed_df,
    make_cart_line,
    make_product,
    make_response,
    write_table,
)
from tests.helpers import plans_run, values
from tillhouse import cli
from tillhouse.feed.monitoring import ExtractVolumeError
from tillhouse.plans import daily, gold, guarded, repair, silver
from tillhouse.plans.backfill import backfill
from tillhouse.run import RunContext
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BLOCK_PARTITIONED_CART_TABLES,
    BRONZE_CARTS,
    CORE_TABLES,
    ENTITIES,
    EXTRACT_VOLUMES,
    FEED_PAYLOADS,
    FEED_REJECTS,
    GOLD_HISTORY,
    GOLD_SALES_BY_CATEGORY,
    GOLD_TOP_PRODUCTS,
    IDS_PER_BLOCK,
    QUALITY_CHECK_LOG,
    QUALITY_VERDICTS,
    SILVER_CART_ITEMS,
    SILVER_PRODUCTS,
    UNLOADABLE_RECORDS,
)

# Covers a product repeated in a cart, a null brand, an unsold product and two half-cent roundings.
CATALOGUE = [
    make_product(1, category="beauty", stock=5),
    make_product(2, title="Comb", category="beauty", brand=None, price=5.5),
    make_product(3, title="Desk", category="furniture", brand="Orme", price=100),
    make_product(4, title="Lamp", category="lighting", brand="Orme", price=20),
]
CARTS = [
    make_cart(
        10,
        make_cart_line(1, 2, discountedTotal=18),
        make_cart_line(1, 1, discountedTotal=9.5),
        make_cart_line(3, 1, 100, discountedTotal=80),
    ),
    make_cart(
        11,
        make_cart_line(1, 3, discountedTotal=26.001),
        make_cart_line(2, 1, 5.5),
        make_cart_line(3, 2, 100, discountedTotal=175.005),
    ),
]
RESPONSES_BY_DAY = {
    "day-1": [
        make_response(1, "products", CATALOGUE),
        make_response(2, "carts", CARTS),
    ],
    # Product 1 is updated, product 2 has an invalid price, and product 3 is removed from cart 10.
    "day-2": [
        make_response(
            3,
            "products",
            [make_product(1, price=12), make_product(2, price="n/a")],
            run_id="day-2",
        ),
        make_response(
            4, "carts", [make_cart(10, make_cart_line(1, 3))], run_id="day-2"
        ),
    ],
    # The source API is unavailable.
    "day-3": [make_response(5, "carts", run_id="day-3", http_status=503)],
}
ALL_TABLES = (
    *CORE_TABLES,
    FEED_REJECTS,
    UNLOADABLE_RECORDS,
    QUALITY_VERDICTS,
    GOLD_HISTORY,
)


def run_day(warehouse, day):
    return daily.run_daily(
        warehouse,
        make_feed_df(warehouse.spark, *RESPONSES_BY_DAY[day]),
        RunContext(day, NOW),
    )


def copy_warehouse(warehouse, target_dir):
    return Warehouse(
        warehouse.spark, shutil.copytree(warehouse.root, str(target_dir / "copy"))
    )


def snapshot_warehouse(warehouse):
    """Return the rows of each table, excluding audit IDs, whose values are arbitrary."""
    return {
        table.name: values(warehouse.read(table).drop("id")) for table in ALL_TABLES
    }


@pytest.fixture(scope="module")
def after_day_1(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("day-1")))
    run_day(warehouse, "day-1")
    return warehouse


@pytest.fixture(scope="module")
def after_day_2(after_day_1, tmp_path_factory):
    warehouse = copy_warehouse(after_day_1, tmp_path_factory.mktemp("day-2"))
    run_day(warehouse, "day-2")
    return warehouse


def test_valid_run_publishes_expected_gold_metrics(after_day_1):
    def to_decimals(*texts):
        return tuple(Decimal(text) for text in texts)

    assert after_day_1.read(QUALITY_CHECK_LOG).isEmpty()
    assert values(after_day_1.read(GOLD_SALES_BY_CATEGORY)) == [
        ("beauty", 2, 2, 7, *to_decimals("65.50", "59.00", "9.92", "29.50"), NOW),
        (
            "furniture",
            1,
            2,
            3,
            *to_decimals("300.00", "255.01", "15.00", "127.51"),
            NOW,
        ),
    ]
    assert values(after_day_1.read(GOLD_TOP_PRODUCTS).drop("computed_at")) == [
        (1, 3, "Desk", "furniture", "Orme", 3, Decimal("255.01"), 2),
        (2, 1, "Soap", "beauty", "Aube", 6, Decimal("53.50"), 2),
        (3, 2, "Comb", "beauty", None, 1, Decimal("5.50"), 1),
    ]


def test_product_upsert_updates_only_mutable_columns_and_never_deletes(after_day_2):
    products = after_day_2.read(SILVER_PRODUCTS)
    assert values(products, "product_id", "price", "stock", "category") == [
        (1, 12, None, "beauty"),
        (2, 5.5, None, "beauty"),
        (3, 100, None, "furniture"),
        (4, 20, None, "lighting"),
    ]
    assert values(after_day_2.read(UNLOADABLE_RECORDS)) == [
        (
            "bronze_products",
            2,
            "bad_value",
            "price",
            json.dumps(make_product(2, price="n/a")),
        )
    ]


def test_quality_gate_failure_is_logged_and_leaves_gold_unchanged(after_day_2):
    assert values(
        after_day_2.read(QUALITY_CHECK_LOG), "run_id", "rule_name", "entity_key"
    ) == [
        ("day-2", "items_quantity_matches_cart", "10"),
        ("day-2", "items_reconciliation", "10"),
    ]
    assert values(after_day_2.read(GOLD_HISTORY))[-1] == (
        "day-2",
        "day-1",
        Decimal("314.01"),
    )


def test_replay_is_idempotent(after_day_2, tmp_path):
    replayed = copy_warehouse(after_day_2, tmp_path)
    run_day(replayed, "day-2")
    assert replayed.version(BRONZE_CARTS) > after_day_2.version(BRONZE_CARTS)
    assert snapshot_warehouse(replayed) == snapshot_warehouse(after_day_2)


def test_run_resumed_after_crash_between_writes_matches_uninterrupted_run(
    after_day_1, after_day_2, tmp_path
):
    class FailingWarehouse(Warehouse):
        def replace(self, table, *args, **kwargs):
            if table == SILVER_CART_ITEMS:
                raise ConnectionError("the cluster is gone")
            super().replace(table, *args, **kwargs)

    restarted = copy_warehouse(after_day_1, tmp_path)
    with pytest.raises(ConnectionError):
        run_day(FailingWarehouse(restarted.spark, restarted.root), "day-2")
    assert restarted.version(SILVER_CART_ITEMS) == after_day_1.version(
        SILVER_CART_ITEMS
    )
    bronze_version = restarted.version(BRONZE_CARTS)

    run_day(restarted, "day-2")
    assert restarted.version(BRONZE_CARTS) == bronze_version
    assert snapshot_warehouse(restarted) == snapshot_warehouse(after_day_2)


def test_backfill_matches_sequential_daily_runs(
    spark, after_day_2, warehouse, tmp_path
):
    sequential_warehouse = copy_warehouse(after_day_2, tmp_path)
    run_day(sequential_warehouse, "day-3")
    backfill(
        warehouse,
        make_feed_df(
            spark,
            *(row for responses in RESPONSES_BY_DAY.values() for row in responses)
        ),
        NOW,
    )
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(sequential_warehouse)
    assert gold.get_published_run_id(warehouse) == "day-1"


def test_incremental_run_adds_carts_without_rewriting_existing_partitions(
    spark, after_day_1, tmp_path
):
    def list_first_partition_files():
        return [
            warehouse.read(table, ["0"]).inputFiles()
            for table in BLOCK_PARTITIONED_CART_TABLES
        ]

    warehouse = copy_warehouse(after_day_1, tmp_path)
    repair.repartition_carts(warehouse)
    files_before = list_first_partition_files()
    new_cart = make_response(
        9,
        "carts",
        [make_cart(IDS_PER_BLOCK, make_cart_line(4))],
        hours=24,
        run_id="day-2",
    )
    daily.run_daily(
        warehouse,
        make_feed_df(spark, new_cart),
        RunContext("day-2", NOW),
        delivered_only=True,
    )

    assert all(files_before) and list_first_partition_files() == files_before
    assert values(warehouse.read(GOLD_HISTORY))[-1] == (
        "day-2",
        "day-2",
        Decimal("324.01"),
    )


def test_sync_deletes_stale_cart_item_and_passes_quality_gate(
    spark, after_day_2, tmp_path, capsys
):
    warehouse = copy_warehouse(after_day_2, tmp_path)
    run = RunContext("repair", NOW)
    argv = ["check", "--warehouse", warehouse.root]
    assert cli.main(argv, spark) == 1
    assert (
        "items_quantity_matches_cart, items_reconciliation" in capsys.readouterr().err
    )

    assert values(repair.sync_cart_items(warehouse, run)) == [
        (10, 3, "delete", 1, None, 80, None)
    ]
    assert repair.sync_cart_items(warehouse, run).isEmpty()
    assert {result.verdict for result in silver.check_silver(warehouse, run)} == {
        "passed"
    }


def test_rebuild_drops_data_no_longer_in_bronze(after_day_2, tmp_path):
    warehouse = copy_warehouse(after_day_2, tmp_path)
    repair.rebuild_silver_and_gold(warehouse, RunContext("rebuild", NOW))
    assert values(
        warehouse.read(GOLD_SALES_BY_CATEGORY), "category", "quantite_vendue"
    ) == [
        ("bath", 6),
        ("furniture", 2),
    ]


def test_daily_command_loads_plain_response_files(spark, after_day_1, tmp_path):
    for row in RESPONSES_BY_DAY["day-1"]:
        (tmp_path / row["entity"]).mkdir()
        (tmp_path / row["entity"] / "page-1.json").write_text(row["body"])
    root = str(tmp_path / "warehouse")
    argv = [
        "daily",
        str(tmp_path),
        "--plain-files",
        "--warehouse",
        root,
        "--at",
        "2025-01-01",
    ]

    assert cli.main(argv, spark) == 0
    published_df = Warehouse(spark, root).read(GOLD_SALES_BY_CATEGORY)
    assert values(published_df) == values(after_day_1.read(GOLD_SALES_BY_CATEGORY))
    assert values(read_dashboard_sales(Warehouse(spark, root))) == values(published_df)


def read_dashboard_sales(warehouse):
    return guarded.get_dashboard_warehouse(warehouse).read(GOLD_SALES_BY_CATEGORY)


@pytest.mark.parametrize("feed", ["failed", "empty files", "no files"])
def test_daily_command_aborts_on_failed_or_empty_extract(
    spark, after_day_1, tmp_path, feed
):
    warehouse = copy_warehouse(after_day_1, tmp_path)
    source_args = [str(tmp_path), "--plain-files"]
    if feed == "failed":
        source_args = [write_table(tmp_path, FEED_PAYLOADS, RESPONSES_BY_DAY["day-3"])]
    for entity in ENTITIES if feed == "empty files" else ():
        (tmp_path / entity).mkdir()
        (tmp_path / entity / "page-1.json").write_text(json.dumps({entity: []}))

    argv = ["daily", *source_args, "--warehouse", warehouse.root, "--run-id", "day-3"]
    assert cli.main(argv, spark) == 1
    assert all(
        warehouse.version(table) == after_day_1.version(table) for table in CORE_TABLES
    )
    volumes = values(warehouse.read(EXTRACT_VOLUMES), "run_id", "records", "verdict")
    assert volumes == [("day-3", 0, "empty")] * 2


def test_sync_rewrites_only_changed_partitions(after_day_2, tmp_path):
    warehouse = copy_warehouse(after_day_2, tmp_path)
    repair.repartition_carts(warehouse, ids_per_block=1)
    files_before = warehouse.read(SILVER_CART_ITEMS, ["11"]).inputFiles()
    repair.sync_cart_items(warehouse, RunContext("repair", NOW))

    assert (
        files_before
        and warehouse.read(SILVER_CART_ITEMS, ["11"]).inputFiles() == files_before
    )
    assert values(warehouse.read(SILVER_CART_ITEMS, ["10"]), "product_id") == [(1,)]


def test_incremental_run_also_loads_extract_ingested_by_rejected_run(
    spark, after_day_1, tmp_path
):
    warehouse = copy_warehouse(after_day_1, tmp_path)
    products_only_feed = make_feed_df(
        spark, make_response(7, "products", [make_product(5)], run_id="day-2")
    )
    with pytest.raises(ExtractVolumeError, match="carts: empty"):
        guarded.run_guarded(
            warehouse, products_only_feed, RunContext("day-2", NOW), delivered_only=True
        )
    assert warehouse.version(SILVER_PRODUCTS) == after_day_1.version(SILVER_PRODUCTS)

    complete_feed = make_feed_df(
        spark,
        make_response(8, "products", [make_product(6)], hours=48, run_id="day-3"),
        make_response(
            9, "carts", [make_cart(12, make_cart_line(5))], hours=48, run_id="day-3"
        ),
    )
    guarded.run_guarded(
        warehouse, complete_feed, RunContext("day-3", NOW), delivered_only=True
    )
    assert values(read_dashboard_sales(warehouse), "category", "ca_net")[0] == (
        "bath",
        10,
    )


def test_run_outcomes_reuse_item_count_from_latest_quality_gate(
    spark, after_day_1, tmp_path
):
    new_carts = [
        make_cart(12, make_cart_line(1)),
        make_cart(12, make_cart_line(1)),
        make_cart(None, make_cart_line(2)),
    ]
    feed = make_feed_df(
        spark,
        make_response(6, "products", [make_product(5)], run_id="day-2"),
        make_response(7, "products", [make_product(6)], run_id="day-3"),
        make_response(8, "carts", new_carts, run_id="day-3"),
        make_response(9, "carts", run_id="day-4", body=None),
    )
    with plans_run(spark) as plans:
        outcomes = guarded.run_all_guarded(
            copy_warehouse(after_day_1, tmp_path), feed, NOW
        )

    assert values(outcomes, "run_id", "outcome", "silver_item_rows") == [
        ("day-2", "refused", 5),
        ("day-3", "published", 6),
        ("day-4", "refused", 6),
    ]
    assert (
        sum(
            "silver_item_rows" in plan and "/silver_cart_items/" in plan
            for plan in plans
        )
        == 1
    )
