"""Price change events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, struct, unix_seconds

from tillhouse.feed.payloads import FETCH_ORDER
from tillhouse.operators.ordered import with_previous_value
from tillhouse.operators.rows import join_aggregate, last_per_key, union_by_name
from tillhouse.run import RunContext
from tillhouse.sources.scratch import saved
from tillhouse.sources.warehouse import Warehouse, collect_partition_names
from tillhouse.streaming.job import StreamJob, add_new_rows, parse_loadable_records
from tillhouse.tables import Table, block_partition_expr, day_partition_expr

RECORD_COLUMNS = {"payload_id": "bigint", "record_no": "int", "product_id": "bigint"}

DELIVERED_PRICES = Table(
    "delivered_prices",
    {**RECORD_COLUMNS, "fetched_at": "timestamp", "price": "decimal(10,2)"},
    key=("payload_id", "record_no"),
    partition=day_partition_expr("fetched_at"),
)
PRICE_CHANGES = Table(
    "price_changes",
    {
        **RECORD_COLUMNS,
        "changed_at": "timestamp",
        "old_price": "decimal(10,2)",
        "new_price": "decimal(10,2)",
    },
    key=("payload_id", "record_no"),
    partition=day_partition_expr("changed_at"),
)
LAST_PRICES = Table(
    "last_prices",
    DELIVERED_PRICES.columns,
    key=("product_id",),
    partition=block_partition_expr("product_id"),
)


def price_changes_stream(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Maintain `price_changes`: one event per record whose price differs from the previous fetch.

    In-order records only need `last_prices` for comparison. A late record can add, change or remove
    adjacent events, so the full price history is also stored and used only for late records.
    """
    warehouse.create(PRICE_CHANGES)
    if warehouse.version(DELIVERED_PRICES) and not warehouse.version(LAST_PRICES):
        warehouse.replace(LAST_PRICES, _latest(warehouse.read(DELIVERED_PRICES)))
    prices = LAST_PRICES.conform(
        parse_loadable_records(payloads, "products", "product_id", "price")
    )

    def process_batch(batch_df: DataFrame, _: RunContext) -> None:
        if not add_new_rows(warehouse, DELIVERED_PRICES, batch_df):
            return
        earliest_fetches = batch_df.groupBy("product_id").agg(
            F.min(struct(*FETCH_ORDER)).alias("earliest")
        )
        last_prices = warehouse.read(
            LAST_PRICES, collect_partition_names(batch_df, LAST_PRICES)
        )
        last_prices = saved(last_prices.join(earliest_fetches, "product_id"))
        late_products = last_prices.filter(col("earliest") <= struct(*FETCH_ORDER))

        in_order_prices = union_by_name([batch_df, last_prices.drop("earliest")]).join(
            late_products, "product_id", "anti"
        )
        add_new_rows(
            warehouse, PRICE_CHANGES, saved(detect_price_changes(in_order_prices))
        )
        _recompute_price_changes(
            warehouse, batch_df.join(late_products, "product_id", "semi")
        )
        # Write this last: a batch replayed afterwards is treated as late data and recomputed.
        warehouse.merge(
            LAST_PRICES,
            batch_df,
            lambda existing_df: _latest(existing_df.unionByName(batch_df)),
        )

    return StreamJob("price_changes", warehouse, prices, process_batch)


def detect_price_changes(prices: DataFrame) -> DataFrame:
    """Return a change event for each price that differs from the product's previous price."""
    minute_bucket = floor(unix_seconds("fetched_at") / 60)
    return (
        with_previous_value(prices, "product_id", FETCH_ORDER, minute_bucket, "price")
        .filter(col("price") != col("previous"))
        .select(*RECORD_COLUMNS, "fetched_at", "previous", "price")
        .toDF(*PRICE_CHANGES.columns)
    )


def _recompute_price_changes(warehouse: Warehouse, late_records: DataFrame) -> None:
    """Recompute the events of products with late records, from the earliest record's day onward."""
    late_days = collect_partition_names(late_records, DELIVERED_PRICES)
    if not late_days:
        return
    all_days = warehouse.parts(DELIVERED_PRICES)
    first_day = min(int(day) for day in late_days)
    affected_days = {day for day in all_days if int(day) >= first_day}
    product_ids = late_records.select("product_id").distinct()

    def read_price_history(days: set[str]) -> DataFrame:
        prices = warehouse.read(DELIVERED_PRICES, days)
        return join_aggregate(prices, product_ids, ["product_id"], "left_semi")

    existing_events = warehouse.read(PRICE_CHANGES, affected_days)
    unaffected_events = join_aggregate(
        existing_events, product_ids, ["product_id"], "left_anti"
    )
    recomputed_events = detect_price_changes(
        _latest(read_price_history(all_days - affected_days)).unionByName(
            read_price_history(affected_days)
        )
    )
    warehouse.replace(
        PRICE_CHANGES, unaffected_events.unionByName(recomputed_events), affected_days
    )


def _latest(prices: DataFrame) -> DataFrame:
    return last_per_key(prices, ["product_id"], FETCH_ORDER)
