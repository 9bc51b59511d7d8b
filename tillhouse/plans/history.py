"""Product catalogue history, derived from successive full extracts.

Snapshots have one row per product and run, so window partitions are bounded by the number of runs.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.feed.records import PRODUCT_VALUE_COLUMNS, explode_merged_items
from tillhouse.feed.snapshots import build_cart_snapshots, build_product_snapshots
from tillhouse.functions.text import list_changed_fields
from tillhouse.operators.ordered import as_of_join
from tillhouse.operators.rows import first_per_key, join_old_and_new, union_by_name
from tillhouse.operators.runs import build_run_calendar, filter_runs_after
from tillhouse.sources.scratch import saved
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import SILVER_PRODUCTS, Table

TRACKED_COLUMNS = ("title", "category", "brand", "price")

PRODUCT_HISTORY = Table(
    "product_history",
    {
        "product_id": "bigint",
        "version": "int",
        **{name: SILVER_PRODUCTS.columns[name] for name in TRACKED_COLUMNS},
        "valid_from_run": "string",
        "valid_to_run": "string",
        "is_current": "boolean",
    },
    key=("product_id", "version"),
)


def build_change_feed(payloads: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive catalogue snapshots.

    Runs without products are skipped so that an empty response does not produce deletes.
    """
    snapshots_df = saved(build_product_snapshots(payloads, *PRODUCT_VALUE_COLUMNS))
    previous_df = (
        snapshots_df.join(build_run_calendar(snapshots_df), "run_id")
        .filter(isnotnull("next_run_id"))
        .select(
            col("next_run_id").alias("run_id"), "product_id", *PRODUCT_VALUE_COLUMNS
        )
    )
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    changed_columns = when(
        action == "update", list_changed_fields(old, new, PRODUCT_VALUE_COLUMNS)
    )
    return (
        join_old_and_new(previous_df, snapshots_df, ["run_id", "product_id"])
        .filter(~old.eqNullSafe(new))
        .select(
            "run_id",
            "product_id",
            action.alias("action"),
            changed_columns.alias("changed_columns"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
        )
    )


def update_product_history(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Apply the runs after the last processed one to `product_history`, an SCD Type 2 dimension.

    A change to title, category, brand or price closes the current version and opens a new one.
    A product missing from a run keeps its current version, and replaying a run is a no-op.
    """
    pending_df = filter_runs_after(
        payloads, warehouse.notes(PRODUCT_HISTORY).get("last_run_id")
    )
    last_run_id = (
        pending_df.filter("entity = 'products'").agg(F.max("run_id")).first()[0]
    )
    if last_run_id is None:
        return

    existing_df = warehouse.read(PRODUCT_HISTORY)
    snapshots_df = build_product_snapshots(pending_df, *TRACKED_COLUMNS)
    snapshots_df = snapshots_df.withColumnRenamed("run_id", "valid_from_run")
    product_window = Window.partitionBy("product_id").orderBy("valid_from_run")
    tracked_values = struct(*TRACKED_COLUMNS)
    first_version = coalesce(first("version").over(product_window), lit(1))
    versions_df = (
        union_by_name([existing_df.filter("is_current"), snapshots_df])
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(product_window)),
        )
        .filter("changed")
        .withColumns(
            {
                "version": first_version + row_number().over(product_window) - 1,
                "valid_to_run": lead("valid_from_run").over(product_window),
            }
        )
        .withColumn("is_current", isnull("valid_to_run"))
    )
    history_df = union_by_name([existing_df.filter("NOT is_current"), versions_df])
    warehouse.replace(PRODUCT_HISTORY, history_df, notes={"last_run_id": last_run_id})


def join_lines_to_effective_price(payloads: DataFrame) -> DataFrame:
    """Join the lines of each cart's first version to the catalogue price as of that run."""
    first_versions_df = first_per_key(
        build_cart_snapshots(payloads, "items"), ["cart_id"], ["run_id"]
    )
    columns = ["cart_id", "product_id", "run_id", "quantity", "unit_price"]
    lines_df = saved(explode_merged_items(first_versions_df, "run_id").select(*columns))
    return as_of_join(
        lines_df, build_product_snapshots(payloads, "price"), "product_id", "run_id"
    ).select(
        *columns,
        col("in_force.run_id").alias("price_run_id"),
        col("in_force.price").alias("catalogue_price"),
        (col("unit_price") - col("in_force.price")).alias("price_gap"),
    )
