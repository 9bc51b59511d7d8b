"""Table maintenance jobs that do not refetch from the source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.feed import bronze
from tillhouse.feed.records import LINE_COLUMNS, explode_merged_items
from tillhouse.functions.text import list_changed_fields
from tillhouse.operators.rows import join_old_and_new, union_by_name
from tillhouse.operators.skew import HotKeys
from tillhouse.plans import gold, silver
from tillhouse.run import RunContext
from tillhouse.sources.scratch import ScratchFolder, saved
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BLOCK_PARTITIONED_CART_TABLES,
    BRONZE_CARTS,
    IDS_PER_BLOCK,
    SILVER_CART_ITEMS,
    block_partition_expr,
)


def rebuild_silver_and_gold(warehouse: Warehouse, run: RunContext) -> None:
    """Run a full refresh of silver and gold from bronze, bypassing the quality gate."""
    silver.load_all(warehouse, run, afresh=True)
    gold.publish_gold(warehouse, run)


def repartition_carts(warehouse: Warehouse, ids_per_block: int = IDS_PER_BLOCK) -> None:
    """Repartition the three cart tables with a new block size, which later writes also use.

    A load rewrites every partition it touches, so a block should not span many loads' worth of ids.
    """
    for table in BLOCK_PARTITIONED_CART_TABLES:
        warehouse.lay_out(table, block_partition_expr("cart_id", ids_per_block))


def sync_cart_items(warehouse: Warehouse, run: RunContext) -> DataFrame:
    """Sync the item table with the lines of each loadable bronze cart and return the changes.

    The regular load never deletes, so a line removed from a cart stays in silver and fails
    reconciliation indefinitely. This job deletes it. Unchanged lines keep their `transformed_at`,
    and unchanged partitions are not rewritten.
    """
    key = SILVER_CART_ITEMS.key
    compared_columns = ("user_id", *LINE_COLUMNS)
    old, new = col("old"), col("new")
    is_unchanged = list_changed_fields(old, new, compared_columns) == ""
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(~is_unchanged, "update")
    )

    with ScratchFolder(warehouse.spark) as scratch:
        carts = scratch.save(
            bronze.get_current_carts(warehouse.read(BRONZE_CARTS), "user_id", "items")
        )
        existing_items = warehouse.read(
            SILVER_CART_ITEMS, warehouse.parts_for(SILVER_CART_ITEMS, carts)
        )
        hot_keys = HotKeys(existing_items, "cart_id")
        affected_items = hot_keys.join(
            existing_items, carts.select("cart_id"), "cart_id", "left_semi"
        )
        compared_lines = join_old_and_new(
            affected_items, explode_merged_items(carts, "user_id"), key
        )
        changes = saved(
            compared_lines.withColumn("action", action).dropna(subset=["action"])
        )

    def apply_changes(target: DataFrame) -> DataFrame:
        unchanged = target.join(changes.select(*key), list(key), "left_anti")
        upserts = changes.filter(new.isNotNull()).select(
            "new.*", run.now.alias("transformed_at")
        )
        return union_by_name([unchanged, upserts])

    warehouse.merge(SILVER_CART_ITEMS, changes, apply_changes)
    return changes.select(
        *key,
        "action",
        old["quantity"].alias("old_quantity"),
        new["quantity"].alias("new_quantity"),
        old["line_discounted_total"].alias("old_net"),
        new["line_discounted_total"].alias("new_net"),
    )
