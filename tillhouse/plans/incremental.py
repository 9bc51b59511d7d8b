"""Incremental loads that apply changes instead of recomputing everything."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    unix_micros,
    when,
)

from tillhouse.feed import bronze
from tillhouse.feed.records import PRODUCT_VALUE_COLUMNS
from tillhouse.feed.snapshots import build_product_snapshots
from tillhouse.functions.numbers import MONEY_TYPE, sum_or_zero
from tillhouse.operators.runs import filter_runs_after
from tillhouse.operators.upsert import upsert
from tillhouse.plans.silver import silver_batch, upsert_silver
from tillhouse.run import RunContext
from tillhouse.sources.scratch import ScratchFolder, saved
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRONZE_CARTS,
    MUTABLE_PRODUCT_COLUMNS,
    IMMUTABLE_PRODUCT_COLUMNS,
    SILVER_CART_ITEMS,
    SILVER_PRODUCTS,
    Table,
)

# The product table plus tracking columns: how many runs upserted each product, and which did so last.
TRACKED_PRODUCTS = SILVER_PRODUCTS.widened(
    {"times_taken": "int", "last_run_id": "string"}
)

TOTALS_COLUMNS = {"lines": "bigint", "units": "bigint", "net": MONEY_TYPE}
PRODUCT_TOTALS = Table(
    "product_totals", {"product_id": "bigint", **TOTALS_COLUMNS}, key=("product_id",)
)


def read_tracked_products(warehouse: Warehouse) -> DataFrame:
    """Read the product table with its tracking columns. `times_taken` is 0 for rows from other jobs."""
    return warehouse.read(TRACKED_PRODUCTS).fillna({"times_taken": 0})


def load_updated_products(
    warehouse: Warehouse, payloads: DataFrame, run: RunContext
) -> None:
    """Upsert only the new or updated products from the runs after the last completed one.

    A record is an update if its `source_updated_at` is after the watermark and not in the future.
    Each run's starting watermark depends only on the timestamps of earlier runs, so all pending
    runs are applied in a single write, committed together with the new watermark and last run ID.
    """
    existing_df = read_tracked_products(warehouse)
    metadata = warehouse.notes(TRACKED_PRODUCTS)
    updated_micros = when(
        col("source_updated_at") <= run.now, unix_micros("source_updated_at")
    )
    watermark = (
        metadata["mark"]
        if "mark" in metadata
        else existing_df.agg(F.max(updated_micros)).first()[0]
    )

    with ScratchFolder(warehouse.spark) as scratch:
        pending_df = filter_runs_after(payloads, metadata.get("last_run_id"))
        snapshots_df = scratch.save(
            build_product_snapshots(pending_df, *PRODUCT_VALUE_COLUMNS)
        )
        start_watermarks = {}
        for run_id, max_updated in sorted(
            snapshots_df.groupBy("run_id").agg(F.max(updated_micros)).collect()
        ):
            start_watermarks[run_id] = watermark
            watermark = max(
                (ts for ts in (watermark, max_updated) if ts is not None), default=None
            )
        if not start_watermarks:
            return

        watermark_map = map_from_arrays(
            lit(list(start_watermarks)), lit(list(start_watermarks.values()))
        )
        is_update = coalesce(
            updated_micros > watermark_map[col("run_id")], updated_micros.isNotNull()
        )
        batch_df = _collapse_product_changes(
            snapshots_df, existing_df, is_update
        ).withColumn("transformed_at", run.now)
        update_columns = set(batch_df.columns) - set(IMMUTABLE_PRODUCT_COLUMNS)
        warehouse.replace(
            TRACKED_PRODUCTS,
            upsert(existing_df, batch_df, TRACKED_PRODUCTS.key, update_columns),
            notes={"mark": watermark, "last_run_id": max(start_watermarks)},
        )


def _collapse_product_changes(
    snapshots_df: DataFrame, existing_df: DataFrame, is_update: Column
) -> DataFrame:
    """Merge each product's changes: immutable columns from the first, mutable columns from the last."""
    prior_counts_df = existing_df.select(
        "product_id", col("times_taken").alias("taken_before")
    )
    first_run_id = F.min("run_id").over(Window.partitionBy("product_id"))
    is_new = isnull("taken_before") & (col("run_id") == first_run_id)
    return (
        snapshots_df.join(prior_counts_df, "product_id", "left")
        .withColumn("taken", is_new | is_update)
        .filter("taken")
        .groupBy("product_id")
        .agg(
            *(min_by(name, "run_id").alias(name) for name in IMMUTABLE_PRODUCT_COLUMNS),
            *(max_by(name, "run_id").alias(name) for name in MUTABLE_PRODUCT_COLUMNS),
            (count("*") + coalesce(F.max("taken_before"), lit(0))).alias("times_taken"),
            F.max("run_id").alias("last_run_id"),
        )
    )


def load_carts_and_totals(warehouse: Warehouse, run: RunContext) -> DataFrame:
    """Upsert cart lines from bronze, apply the delta to `product_totals` and return the changed totals.

    The totals table records which version of the item table it reflects. If that version is stale,
    as on the first call or after a crash between the two writes, the totals are recomputed first.
    """
    items_df = warehouse.read(SILVER_CART_ITEMS)

    def write_totals(totals_df: DataFrame) -> None:
        metadata = {"items_version": warehouse.version(SILVER_CART_ITEMS)}
        warehouse.replace(PRODUCT_TOTALS, totals_df, notes=metadata)

    if warehouse.notes(PRODUCT_TOTALS).get("items_version") != warehouse.version(
        SILVER_CART_ITEMS
    ):
        write_totals(_compute_totals_delta(items_df.withColumn("sign", lit(1))))
    old_totals_df = warehouse.read(PRODUCT_TOTALS)

    with ScratchFolder(warehouse.spark) as scratch:
        typed_df = bronze.parse_bronze(warehouse.read(BRONZE_CARTS), "carts")
        batch_df = scratch.save(silver_batch(typed_df, SILVER_CART_ITEMS))
        replaced_df = items_df.join(
            batch_df, list(SILVER_CART_ITEMS.key), "left_semi"
        ).select(batch_df.columns)
        signed_df = batch_df.withColumn("sign", lit(1)).union(
            replaced_df.withColumn("sign", lit(-1))
        )
        changes_df = saved(
            _apply_totals_delta(old_totals_df, _compute_totals_delta(signed_df))
        )
        upsert_silver(warehouse, SILVER_CART_ITEMS, batch_df, run)

    new_totals_df = changes_df.select(
        "product_id", *(col(f"new_{name}").alias(name) for name in TOTALS_COLUMNS)
    )
    write_totals(upsert(old_totals_df, new_totals_df, PRODUCT_TOTALS.key))
    return changes_df


def _compute_totals_delta(lines_df: DataFrame) -> DataFrame:
    sign = col("sign").cast("bigint")
    return lines_df.groupBy("product_id").agg(
        F.sum(sign).alias("lines"),
        F.sum(sign * col("quantity")).alias("units"),
        sum_or_zero(col("sign") * col("line_discounted_total")).alias("net"),
    )


def _apply_totals_delta(totals_df: DataFrame, delta_df: DataFrame) -> DataFrame:
    """Return the `old_` and `new_` totals for products with a non-zero delta."""
    old_totals_df = totals_df.withColumnsRenamed(
        {name: f"old_{name}" for name in TOTALS_COLUMNS}
    )
    old_values = {name: coalesce(f"old_{name}", lit(0)) for name in TOTALS_COLUMNS}
    return (
        delta_df.filter("lines != 0 OR units != 0 OR net != 0")
        .join(old_totals_df, "product_id", "left")
        .select(
            "product_id",
            *(
                old_values[name].cast(dtype).alias(f"old_{name}")
                for name, dtype in TOTALS_COLUMNS.items()
            ),
            *(
                (old_values[n] + col(n)).cast(dtype).alias(f"new_{n}")
                for n, dtype in TOTALS_COLUMNS.items()
            ),
        )
    )
