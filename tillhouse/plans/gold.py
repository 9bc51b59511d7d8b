"""Gold job: fully refresh the business tables from silver so that no stale rows remain."""

from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics import sales
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    GOLD_SALES_BY_CATEGORY,
    GOLD_TOP_PRODUCTS,
    SilverTables,
    Table,
)

# Maps each gold table to the function that builds it from cart items and products.
GOLD_TABLE_BUILDERS = {
    GOLD_SALES_BY_CATEGORY: sales.by_category,
    GOLD_TOP_PRODUCTS: sales.top_products,
}


def publish_gold(
    warehouse: Warehouse, run: RunContext, silver: SilverTables | None = None
) -> None:
    """Overwrite both gold tables. Applies no quality gate; the daily job decides when to call this."""
    warehouse.create(*GOLD_TABLE_BUILDERS)
    silver = silver or SilverTables(warehouse.read)
    with ScratchFolder(warehouse.spark) as scratch:
        totals_df = scratch.save(sales.compute_product_totals(silver.items))
        tasks = [
            partial(publish_table, warehouse, table, run, silver, totals_df)
            for table in GOLD_TABLE_BUILDERS
        ]
        run_concurrently(warehouse.spark, *tasks)


def publish_table(
    warehouse: Warehouse,
    table: Table,
    run: RunContext,
    silver: SilverTables | None = None,
    sold: DataFrame | None = None,
) -> None:
    """Overwrite one gold table from `silver`, which defaults to the warehouse's silver tables.

    Pass `sold` to reuse the output of `compute_product_totals` for the same silver data.
    """
    silver = silver or SilverTables(warehouse.read)
    gold_df = GOLD_TABLE_BUILDERS[table](silver.items, silver.products, sold=sold)
    warehouse.replace(
        table, gold_df.withColumn("computed_at", run.now), notes={"run_id": run.run_id}
    )


def get_published_run_id(warehouse: Warehouse) -> str | None:
    """Return the ID of the run that last published gold, or None if no run has."""
    return warehouse.notes(GOLD_SALES_BY_CATEGORY).get("run_id")
