"""A star schema over silver: a cart item fact table with product, user and load-date dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, day, lit, month, weekday, year

from tillhouse.functions.times import to_local_date
from tillhouse.operators.rows import get_max_id, union_by_name, assign_surrogate_ids
from tillhouse.operators.skew import HotKeys
from tillhouse.operators.upsert import upsert
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import SILVER_CART_ITEMS, SILVER_PRODUCTS, SilverTables, Table

# Surrogate key of the unknown member, used for products not in the catalogue and for null dates.
UNKNOWN_KEY = -1

PRODUCT_ATTRIBUTES = ("product_id", "title", "category", "brand", "sku", "price")
MEASURES = (
    "quantity",
    "unit_price",
    "discount_percentage",
    "line_total",
    "line_discounted_total",
)

DIM_PRODUCT = Table(
    "dim_product",
    {
        "product_key": "bigint",
        **{name: SILVER_PRODUCTS.columns[name] for name in PRODUCT_ATTRIBUTES},
        "known_product": "boolean",
    },
    key=("product_key",),
)
DIM_USER = Table(
    "dim_user", {"user_key": "bigint", "user_id": "bigint"}, key=("user_key",)
)
DIM_DATE = Table(
    "dim_date",
    {
        "date_key": "int",
        "load_date": "date",
        "year": "int",
        "month": "int",
        "iso_weekday": "int",
    },
    key=("date_key",),
)
FACT_CART_ITEMS = Table(
    "fact_cart_items",
    {
        "cart_id": "bigint",
        "product_id": "bigint",
        "product_key": "bigint",
        "user_key": "bigint",
        "date_key": "int",
        **{name: SILVER_CART_ITEMS.columns[name] for name in MEASURES},
    },
    key=("cart_id", "product_id"),
)


def publish_star_schema(warehouse: Warehouse) -> None:
    """Reload the dimensions, then the facts.

    Surrogate keys are stable and never reused, even if a member is removed from silver, so the
    existing facts stay valid until the new ones are written.
    """
    silver = SilverTables(warehouse.read)
    loaders = (_load_dim_product, _load_dim_user, _load_dim_date)
    run_concurrently(
        warehouse.spark, *(partial(loader, warehouse, silver) for loader in loaders)
    )

    products = warehouse.read(DIM_PRODUCT).filter("known_product")
    product_keys = products.select("product_id", "product_key")
    hot_keys = HotKeys(silver.items, "product_id", "user_id")
    facts = hot_keys.join(silver.items, product_keys, "product_id", "left")
    facts = hot_keys.join(facts, warehouse.read(DIM_USER), "user_id").fillna(
        {"product_key": UNKNOWN_KEY}
    )
    facts_with_date = facts.withColumn(
        "date_key", _date_key(to_local_date(col("transformed_at")))
    )
    warehouse.replace(FACT_CART_ITEMS, facts_with_date)


def join_facts_to_dimensions(warehouse: Warehouse) -> DataFrame:
    """Join the fact table to all three dimensions on their surrogate keys."""
    facts = warehouse.read(FACT_CART_ITEMS)
    hot_keys = HotKeys(facts, "product_key", "user_key")
    facts = hot_keys.join(
        facts, warehouse.read(DIM_PRODUCT).drop("product_id"), "product_key"
    )
    facts = hot_keys.join(facts, warehouse.read(DIM_USER), "user_key")
    return facts.join(warehouse.read(DIM_DATE), "date_key")


def _load_dim_product(warehouse: Warehouse, silver: SilverTables) -> None:
    existing = warehouse.read(DIM_PRODUCT).filter(col("product_key") != UNKNOWN_KEY)
    incoming = silver.products.select(
        *PRODUCT_ATTRIBUTES, lit(True).alias("known_product")
    )
    members = upsert(
        existing.withColumn("known_product", lit(False)), incoming, ["product_id"]
    )
    unknown_member = warehouse.spark.sql(
        f"SELECT {UNKNOWN_KEY} AS product_key, false AS known_product"
    )
    members_with_keys = assign_surrogate_ids(
        members, "product_key", get_max_id(existing, "product_key")
    )
    warehouse.replace(DIM_PRODUCT, union_by_name([members_with_keys, unknown_member]))


def _load_dim_user(warehouse: Warehouse, silver: SilverTables) -> None:
    existing = warehouse.read(DIM_USER)
    incoming = (
        silver.carts.select("user_id").union(silver.items.select("user_id")).distinct()
    )
    members = upsert(existing, incoming, ["user_id"])
    warehouse.replace(
        DIM_USER,
        assign_surrogate_ids(members, "user_key", get_max_id(existing, "user_key")),
    )


def _load_dim_date(warehouse: Warehouse, silver: SilverTables) -> None:
    existing = warehouse.read(DIM_DATE).select("load_date")
    incoming = silver.items.select(to_local_date(col("transformed_at")))
    unknown_member = warehouse.spark.sql("SELECT CAST(NULL AS date)")
    load_date = col("load_date")
    attributes = {
        "date_key": _date_key(load_date),
        "year": year(load_date),
        "month": month(load_date),
        "iso_weekday": weekday(load_date) + 1,
    }
    dates = existing.union(incoming).union(unknown_member).distinct()
    warehouse.replace(DIM_DATE, dates.withColumns(attributes))


def _date_key(date: Column) -> Column:
    return coalesce(
        year(date) * 10000 + month(date) * 100 + day(date), lit(UNKNOWN_KEY)
    )
