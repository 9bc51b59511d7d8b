"""Streaming jobs that incrementally update the bronze, silver and gold layers from responses.

Each stored row records its source delivery, so a late or duplicate delivery never overwrites a
newer one, and no state is needed beyond the tables themselves.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, max_by, min_by, struct

from tillhouse.feed import bronze
from tillhouse.feed.payloads import (
    FETCH_ORDER,
    filter_by_entity,
    validate_responses,
    filter_usable,
)
from tillhouse.feed.records import (
    HEADER_COLUMNS,
    PRODUCT_COLUMNS,
    explode_merged_items,
    filter_loadable,
)
from tillhouse.operators.rows import last_per_key, union_by_name
from tillhouse.plans import silver
from tillhouse.plans.daily import publish_if_passed
from tillhouse.plans.ingest import to_bronze_rows, build_feed_rejects
from tillhouse.quality.policy import DEFAULT_POLICY, QualityPolicy
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.envelopes import read_elements, write_envelopes
from tillhouse.sources.scratch import ScratchFolder, saved
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import DELIVERY_TYPE, StreamJob, add_new_rows
from tillhouse.streaming.open_violations import check_changes
from tillhouse.tables import (
    BRONZE_BY_ENTITY,
    MUTABLE_PRODUCT_COLUMNS,
    CORE_TABLES,
    FEED_REJECTS,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    UNLOADABLE_DELIVERIES,
    SilverTables,
    Table,
    block_partition_expr,
)

# The delivery columns are null for rows that predate the stream, so those rows sort first.
LIVE_PRODUCTS = SILVER_PRODUCTS.widened(
    {"first_delivery": DELIVERY_TYPE, "last_delivery": DELIVERY_TYPE}
).partitioned_by(block_partition_expr("product_id"))
LIVE_CARTS = SILVER_CARTS.widened({"last_delivery": DELIVERY_TYPE})


def bronze_stream(warehouse: Warehouse, payloads: DataFrame, entity: str) -> StreamJob:
    """Build a job that upserts an entity's records into bronze, keeping the latest fetch per key."""
    warehouse.create(_get_live_bronze_table(entity))

    def process_batch(responses: DataFrame, run: RunContext) -> None:
        _load_bronze(
            warehouse,
            entity,
            _extract_keyed_elements(warehouse, entity, responses),
            run,
        )

    return StreamJob(
        f"bronze_{entity}",
        warehouse,
        validate_responses(filter_by_entity(payloads, entity)),
        process_batch,
    )


def silver_products_stream(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Maintain `silver_products` as if its records had been loaded in fetch order.

    Mutable columns come from a product's latest record. The other columns keep their pre-stream
    values or, for a new product, come from its earliest record, even if that record arrives late.

    Rejected responses and elements without an id are written to `feed_rejects`, and records that
    cannot be loaded into silver to `unloadable_deliveries`. Both tables are deduplicated.
    """
    warehouse.create(LIVE_PRODUCTS, FEED_REJECTS, UNLOADABLE_DELIVERIES)

    def process_batch(responses: DataFrame, run: RunContext) -> None:
        _load_products(
            warehouse, _extract_keyed_elements(warehouse, "products", responses), run
        )

    return StreamJob(
        "silver_products",
        warehouse,
        validate_responses(filter_by_entity(payloads, "products")),
        process_batch,
    )


def gated_publish_stream(
    warehouse: Warehouse, payloads: DataFrame, policy: QualityPolicy = DEFAULT_POLICY
) -> StreamJob:
    """Build a job that loads bronze and silver, then publishes gold if all quality gates pass.

    Silver depends only on which responses have arrived, not on their order or batching. Products
    are merged as in `silver_products_stream`, and a cart's latest loadable version replaces its
    header and all its lines. A failed gate blocks gold until a later delivery corrects the data.
    """
    warehouse.create(LIVE_PRODUCTS, LIVE_CARTS, *CORE_TABLES)
    loaders = {"products": _load_products, "carts": _load_carts}

    def load_entity(
        entity: str, responses: DataFrame, run: RunContext
    ) -> dict[Table, DataFrame]:
        elements = _extract_keyed_elements(
            warehouse, entity, filter_by_entity(responses, entity)
        )
        _load_bronze(warehouse, entity, elements, run)
        return loaders[entity](warehouse, elements, run)

    def process_batch(responses: DataFrame, run: RunContext) -> None:
        load_tasks = [
            partial(load_entity, entity, responses, run) for entity in loaders
        ]
        product_changes, cart_changes = run_concurrently(warehouse.spark, *load_tasks)
        verdicts = check_changes(
            warehouse, SilverTables((product_changes | cart_changes).get), run, policy
        )
        publish_if_passed(warehouse, run, verdicts)

    return StreamJob(
        "gated_publish", warehouse, validate_responses(payloads), process_batch
    )


def _get_live_bronze_table(entity: str) -> Table:
    table = BRONZE_BY_ENTITY[entity]
    return table.partitioned_by(block_partition_expr(table.key[0]))


def _extract_keyed_elements(
    warehouse: Warehouse, entity: str, responses: DataFrame
) -> DataFrame:
    """Return the batch's elements that have an id, and write everything else to `feed_rejects`."""
    with ScratchFolder(warehouse.spark) as scratch:
        # Envelope files preserve each record's raw text byte for byte, as in the batch job.
        path = scratch.new_path()
        write_envelopes(
            filter_usable(responses).withColumn("tries", col("attempt")), path
        )
        elements = saved(read_elements(warehouse.spark, [path], entity))
    add_new_rows(warehouse, FEED_REJECTS, build_feed_rejects(responses, elements))
    return elements.filter(isnotnull("record_id"))


def _prepare_loadable_records(
    warehouse: Warehouse, entity: str, elements: DataFrame, run: RunContext
) -> DataFrame:
    """Return the typed, loadable records with audit columns added, and quarantine the rest."""
    typed_df = saved(
        silver.prune_typed_bronze(bronze.parse_contents(elements, entity, "record_id"))
    )
    add_new_rows(warehouse, UNLOADABLE_DELIVERIES, typed_df.filter(isnotnull("reason")))
    audit_columns = {"transformed_at": run.now, "last_delivery": struct(*FETCH_ORDER)}
    return filter_loadable(typed_df).withColumns(audit_columns)


def _load_bronze(
    warehouse: Warehouse, entity: str, elements: DataFrame, run: RunContext
) -> None:
    table = _get_live_bronze_table(entity)
    updates_df = table.conform(to_bronze_rows(elements, table, run))
    update_columns = [
        name for name in table.columns if name not in (*table.key, "loaded_at")
    ]

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = _split_by_batch_keys(
            existing_df, updates_df, *table.key
        )
        combined_df = union_by_name(
            [matched_df.withColumn("was_stored", lit(True)), updates_df]
        )
        merged_df = combined_df.groupBy(*table.key).agg(
            max_by(struct(*update_columns), struct(*FETCH_ORDER)).alias("latest"),
            max_by("loaded_at", isnotnull("was_stored")).alias("loaded_at"),
        )
        return union_by_name(
            [unmatched_df, merged_df.select(*table.key, "latest.*", "loaded_at")]
        )

    warehouse.merge(table, updates_df, merge_updates)


def _load_products(
    warehouse: Warehouse, elements: DataFrame, run: RunContext
) -> dict[Table, DataFrame]:
    update_columns = (*MUTABLE_PRODUCT_COLUMNS, "transformed_at", "last_delivery")
    records = _prepare_loadable_records(warehouse, "products", elements, run)
    updates_df = records.select(*PRODUCT_COLUMNS, "transformed_at", "last_delivery")
    updates_df = updates_df.withColumn("first_delivery", col("last_delivery"))

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        matched_df, unmatched_df = _split_by_batch_keys(
            existing_df, updates_df, "product_id"
        )
        immutable_columns = existing_df.drop("product_id", *update_columns).columns
        versions_by_product = union_by_name([matched_df, updates_df]).groupBy(
            "product_id"
        )
        merged_df = versions_by_product.agg(
            min_by(struct(*immutable_columns), struct("first_delivery")).alias("first"),
            max_by(struct(*update_columns), struct("last_delivery")).alias("last"),
        )
        return union_by_name(
            [unmatched_df, merged_df.select("product_id", "first.*", "last.*")]
        )

    warehouse.merge(LIVE_PRODUCTS, updates_df, merge_updates)
    return {SILVER_PRODUCTS: updates_df.select("product_id").distinct()}


def _load_carts(
    warehouse: Warehouse, elements: DataFrame, run: RunContext
) -> dict[Table, DataFrame]:
    records = _prepare_loadable_records(warehouse, "carts", elements, run)
    records = records.select(
        *HEADER_COLUMNS, "transformed_at", "last_delivery", "items"
    )
    existing_carts = warehouse.read(
        LIVE_CARTS, warehouse.parts_for(LIVE_CARTS, records)
    )
    matched_carts, _ = _split_by_batch_keys(existing_carts, records, "cart_id")
    # An equal delivery also overwrites, so a replay repairs a crash between the two table writes.
    latest_carts = saved(
        last_per_key(records, ["cart_id"], ["last_delivery"])
        .join(
            matched_carts.select("cart_id", col("last_delivery").alias("stored")),
            "cart_id",
            "left",
        )
        .filter("stored IS NULL OR stored <= last_delivery")
        .drop("stored")
    )
    updates_by_table = {
        LIVE_CARTS: latest_carts.drop("items"),
        SILVER_CART_ITEMS: explode_merged_items(
            latest_carts, "user_id", "transformed_at"
        ),
    }

    def replace_carts(table: Table) -> None:
        def merge_updates(existing_df: DataFrame) -> DataFrame:
            return union_by_name(
                [
                    existing_df.join(latest_carts, "cart_id", "left_anti"),
                    updates_by_table[table],
                ]
            )

        warehouse.merge(table, latest_carts, merge_updates)

    run_concurrently(
        warehouse.spark, *(partial(replace_carts, table) for table in updates_by_table)
    )
    return updates_by_table


def _split_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into (matched, unmatched) by batch key. Small batches need no shuffle."""
    batch_keys = batch_df.select(join_key)
    return existing_df.join(batch_keys, join_key, "left_semi"), existing_df.join(
        batch_keys, join_key, "left_anti"
    )
