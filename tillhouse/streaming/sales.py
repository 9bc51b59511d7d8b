"""Live sales by category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, lit, struct

from tillhouse.analytics.sales import ADDITIVE_MEASURES
from tillhouse.feed.payloads import FETCH_ORDER
from tillhouse.functions.numbers import MONEY_TYPE, sum_or_zero
from tillhouse.operators.rows import last_per_key
from tillhouse.run import RunContext
from tillhouse.sources.warehouse import Warehouse, partition_name_expr
from tillhouse.streaming.job import DELIVERY_TYPE, StreamJob, parse_loadable_records
from tillhouse.tables import Table, block_partition_expr

MEASURES = {
    "nb_paniers": "bigint",
    "quantite_vendue": "bigint",
    "ca_brut": MONEY_TYPE,
    "ca_net": MONEY_TYPE,
}

# Per-category measures for each cart's latest version. A cart that contributes nothing keeps a
# placeholder row with a null category, so a late-arriving older version cannot replace it.
CART_CONTRIBUTIONS = Table(
    "live_cart_contributions",
    {"cart_id": "bigint", "delivery": DELIVERY_TYPE, "category": "string", **MEASURES},
    key=("cart_id", "category"),
    partition=block_partition_expr("cart_id"),
)
BLOCK_SUBTOTALS = Table(
    "live_sales_by_block",
    {"block": "string", "category": "string", **MEASURES},
    key=("block", "category"),
)
LIVE_SALES = Table(
    "live_sales_by_category", {"category": "string", **MEASURES}, key=("category",)
)


def category_sales_stream(
    warehouse: Warehouse, payloads: DataFrame, products: DataFrame
) -> StreamJob:
    """Maintain `live_sales_by_category` from the latest version of each cart.

    Each batch re-aggregates only the affected cart id blocks, then sums all block subtotals.
    Recomputing instead of subtracting old values keeps replays idempotent.
    """
    warehouse.create(LIVE_SALES)
    carts = parse_loadable_records(payloads, "carts", "cart_id", "items").select(
        "cart_id", struct(*FETCH_ORDER).alias("delivery"), "items"
    )

    def process_batch(batch_df: DataFrame, _: RunContext) -> None:
        new_contributions = _compute_cart_contributions(
            last_per_key(batch_df, ["cart_id"], ["delivery"]), products
        )
        affected_blocks = warehouse.merge(
            CART_CONTRIBUTIONS,
            batch_df,
            lambda existing_df: _latest(existing_df.union(new_contributions)),
        )
        if not affected_blocks:
            return
        updated_subtotals = (
            warehouse.read(CART_CONTRIBUTIONS, affected_blocks)
            .dropna(subset=["category"])
            .groupBy(partition_name_expr(CART_CONTRIBUTIONS).alias("block"), "category")
            .agg(*_sum_measures())
        )
        unchanged_subtotals = warehouse.read(BLOCK_SUBTOTALS).filter(
            ~col("block").isin(*affected_blocks)
        )
        warehouse.replace(
            BLOCK_SUBTOTALS, unchanged_subtotals.unionByName(updated_subtotals)
        )
        totals = (
            warehouse.read(BLOCK_SUBTOTALS).groupBy("category").agg(*_sum_measures())
        )
        warehouse.replace(LIVE_SALES, totals)

    return StreamJob("category_sales", warehouse, carts, process_batch)


def _compute_cart_contributions(carts: DataFrame, products: DataFrame) -> DataFrame:
    agg_exprs = [
        sum_or_zero(column, MEASURES[name]).alias(name)
        for name, column in ADDITIVE_MEASURES.items()
    ]
    contributions = (
        carts.select("cart_id", "delivery", inline_outer("items"))
        .join(products.select("product_id", "category"), "product_id", "left")
        .groupBy("cart_id", "delivery", "category")
        .agg(lit(1).alias("nb_paniers"), *agg_exprs)
    )
    return CART_CONTRIBUTIONS.conform(contributions)


def _latest(contributions: DataFrame) -> DataFrame:
    """Return the contributions of each cart's latest version, deduplicated by cart and category."""
    latest_delivery = F.max("delivery").over(Window.partitionBy("cart_id"))
    latest_df = contributions.withColumn(
        "current", col("delivery") == latest_delivery
    ).filter("current")
    return latest_df.dropDuplicates(CART_CONTRIBUTIONS.key)


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in MEASURES]
