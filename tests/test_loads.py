"""Tests for upserts, constraints, incremental loads, SCD Type 2 history and the star schema."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    RUN,
    make_bronze_df,
    make_cart,
    make_feed_df,
    make_df,
    make_cart_line,
    make_product,
    make_response,
    make_table_df,
)
from tests.helpers import values
from tillhouse.operators.constraints import ConstraintError, ConstraintReport
from tillhouse.operators.upsert import upsert
from tillhouse.plans import enrich, history, incremental, silver, star
from tillhouse.tables import (
    BRONZE_CARTS,
    BRONZE_PRODUCTS,
    SILVER_CART_ITEMS,
    SILVER_PRODUCTS,
)


def seed_table(warehouse, table, rows):
    warehouse.replace(table, make_table_df(warehouse.spark, table, rows))


def make_daily_catalogue_feed(spark, *catalogues):
    days = enumerate(catalogues, start=1)
    return make_feed_df(
        spark, *(make_response(n, "products", c, run_id=f"day-{n}") for n, c in days)
    )


def load_incrementally(feed_df, load_fn):
    """Load the first two runs, then the full feed, then replay the full feed."""
    for batch_df in (feed_df.filter(col("run_id") <= "day-2"), feed_df, feed_df):
        load_fn(batch_df)


@pytest.mark.parametrize(
    ("refresh", "matched"), [(None, (2, None, 9)), (["a"], (2, None, None))]
)
def test_upsert_applies_source_nulls_and_preserves_nulls_in_unrefreshed_columns(
    spark, refresh, matched
):
    target_df = make_df(spark, [(1, 1, 1), (2, 2, None)], id="int", a="int", b="int")
    source_df = make_df(spark, [(2, None, 9), (3, 3, 3)], id="int", a="int", b="int")
    assert values(upsert(target_df, source_df, ["id"], refresh)) == [
        (1, 1, 1),
        matched,
        (3, 3, 3),
    ]


def test_constraint_violation_rejects_entire_batch(spark, warehouse):
    seed_table(warehouse, SILVER_PRODUCTS, [{"product_id": 9}])
    rows = [{"product_id": 1}] * 3 + [
        {"product_id": 2},
        {"product_id": 2, "title": None},
    ]
    with pytest.raises(ConstraintError) as exc_info:
        silver.upsert_silver(
            warehouse, SILVER_PRODUCTS, make_table_df(spark, SILVER_PRODUCTS, rows), RUN
        )
    assert exc_info.value.inspection == ConstraintReport(
        5, 0, missing_required=1, repeated_keys=1
    )
    assert values(warehouse.read(SILVER_PRODUCTS), "product_id") == [(9,)]


def test_migrated_columns_are_preserved_by_later_loads_and_migrations(spark, warehouse):
    seed_table(warehouse, SILVER_PRODUCTS, [{"product_id": 1}])
    extra_fields = {
        "weight": "heavy",
        "dimensions": {"width": "1.5"},
        "images": ["a", None],
    }
    records = [make_product(1, price=4, **extra_fields), make_product(2, weight=3)]
    warehouse.replace(BRONZE_PRODUCTS, make_bronze_df(spark, "products", records))

    assert enrich.migrate_products(warehouse) == list(enrich.ADDED_PRODUCT_COLUMNS)
    silver.load(warehouse, "products", RUN)
    assert enrich.migrate_products(warehouse) == []
    columns = ("product_id", "price", "weight", "width", "image_count")
    assert values(warehouse.read(SILVER_PRODUCTS), *columns) == [
        (1, 4, None, 1.5, 2),
        (2, 10, None, None, None),
    ]


def test_high_water_mark_skips_stale_and_future_updates_across_restarts(
    spark, warehouse
):
    def make_update(product_id, updated_at, price, **fields):
        return make_product(
            product_id, price=price, meta={"updatedAt": updated_at}, **fields
        )

    existing_row = {
        "product_id": 1,
        "source_updated_at": datetime(2024, 12, 10, tzinfo=UTC),
    }
    seed_table(warehouse, SILVER_PRODUCTS, [existing_row, {"product_id": 4}])
    feed_df = make_daily_catalogue_feed(
        spark,
        [
            make_update(1, "2024-12-10", 2),
            make_update(2, "2099-01-01", 2),
            make_update(4, None, 2),
        ],
        [
            make_update(1, "2024-12-20", 3, category="new"),
            make_update(2, "2099-01-02", 3),
        ],
        [
            make_update(1, "2024-12-19", 4),
            make_update(2, "2024-12-21", 4),
            make_update(3, None, 4),
        ],
    )
    load_incrementally(
        feed_df,
        lambda batch_df: incremental.load_updated_products(warehouse, batch_df, RUN),
    )

    columns = ("product_id", "price", "category", "times_taken", "last_run_id")
    assert values(warehouse.read(SILVER_PRODUCTS), *columns) == [
        (1, 3, "bath", 1, "day-2"),
        (2, 4, "bath", 2, "day-3"),
        (3, 4, "bath", 1, "day-3"),
        (4, 1, "bath", 0, None),
    ]


def test_history_adds_one_version_per_change_and_is_idempotent(spark, warehouse):
    feed_df = make_daily_catalogue_feed(
        spark,
        [make_product(1), make_product(2, brand=None)],
        [make_product(1, price=12)],
        [make_product(1, price="12.001", stock=3), make_product(2, brand=None)],
        [make_product(1)],
    )
    load_incrementally(
        feed_df, lambda batch_df: history.update_product_history(warehouse, batch_df)
    )

    versions_df = warehouse.read(history.PRODUCT_HISTORY).drop(
        "title", "category", "brand"
    )
    assert values(versions_df) == [
        (1, 1, 10, "day-1", "day-2", False),
        (1, 2, 12, "day-2", "day-4", False),
        (1, 3, 10, "day-4", None, True),
        (2, 1, 10, "day-1", None, True),
    ]


def test_product_totals_reflect_loaded_and_externally_modified_items(spark, warehouse):
    items = [
        {"cart_id": 1, "product_id": 5, "quantity": 4},
        {"cart_id": 1, "product_id": 6},
    ]
    seed_table(warehouse, SILVER_CART_ITEMS, items)
    carts = [
        make_cart(1, make_cart_line(5, 2)),
        make_cart(2, make_cart_line(5), make_cart_line(7)),
    ]
    warehouse.replace(BRONZE_CARTS, make_bronze_df(spark, "carts", carts))

    changed_totals_df = incremental.load_carts_and_totals(warehouse, RUN)
    assert values(changed_totals_df) == [(5, 1, 4, 0, 2, 3, 30), (7, 0, 0, 0, 1, 1, 10)]

    warehouse.replace(
        SILVER_CART_ITEMS, warehouse.read(SILVER_CART_ITEMS).filter("product_id != 6")
    )
    assert incremental.load_carts_and_totals(warehouse, RUN).isEmpty()
    assert values(warehouse.read(incremental.PRODUCT_TOTALS)) == [
        (5, 2, 3, 30),
        (7, 1, 1, 10),
    ]


def test_surrogate_keys_are_stable_on_reload_and_never_reused(warehouse):
    def publish(product_ids, user_ids):
        seed_table(
            warehouse,
            SILVER_PRODUCTS,
            [{"product_id": product_id} for product_id in product_ids],
        )
        lines = [
            {"cart_id": u, "user_id": u, "product_id": p}
            for u in user_ids
            for p in (1, 2, 3)
        ]
        seed_table(warehouse, SILVER_CART_ITEMS, lines)
        star.publish_star_schema(warehouse)
        return (
            dict(values(warehouse.read(star.DIM_PRODUCT), "product_id", "product_key")),
            dict(values(warehouse.read(star.DIM_USER), "user_id", "user_key")),
        )

    for old_keys, new_keys in zip(
        publish([2, 3], [8, 9]), publish([1, 2], [7, 8]), strict=True
    ):
        assert old_keys.items() < new_keys.items()
        assert len(set(new_keys.values())) == len(new_keys)
        assert all(
            key > 0 for natural_key, key in new_keys.items() if natural_key is not None
        )

    facts_df = star.join_facts_to_dimensions(warehouse)
    assert facts_df.count() == 6
    unmatched_rows = values(
        facts_df.filter("NOT known_product"), "product_id", "product_key", "date_key"
    )
    assert unmatched_rows == [(3, -1, -1)] * 2
