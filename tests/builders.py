"""Test data builders. All products, carts and responses are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.run import RunContext
from tillhouse.tables import (
    BRONZE_BY_ENTITY,
    FEED_PAYLOADS,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    SilverTables,
    Table,
)

NOW = datetime(2025, 1, 1, tzinfo=UTC)
BASE_FETCH_TIME = datetime(2024, 12, 24, 5, tzinfo=UTC)
RUN = RunContext("run-1", NOW)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Default values for non-nullable silver columns that a test does not set.
DEFAULTS = {
    SILVER_PRODUCTS: {"title": "Soap", "category": "bath", "brand": "Aube", "price": 1},
    SILVER_CARTS: {"user_id": 7},
    SILVER_CART_ITEMS: {"user_id": 7, "quantity": 1, "unit_price": 1},
}


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the table's schema; omitted columns use their default or null."""
    columns = {}
    for name, dtype in table.columns.items():
        values = [(DEFAULTS.get(table, {}) | row).get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            precision, scale = (
                dtype.removeprefix("decimal(").removesuffix(")").split(",")
            )
            columns[name] = pa.array(values, pa.decimal128(int(precision), int(scale)))
        else:
            columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def make_table_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, rows: list[tuple], **columns: str) -> DataFrame:
    """Build a DataFrame from tuples, with the schema given as `name=type` keyword arguments."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return make_table_df(spark, Table("frame", columns, key=()), records)


def write_table(directory: Path, table: Table, rows: list[dict]) -> str:
    path = directory / f"{table.name}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def make_silver(spark: SparkSession, products=(), carts=(), items=()) -> SilverTables:
    rows_by_table = {
        SILVER_PRODUCTS: products,
        SILVER_CARTS: carts,
        SILVER_CART_ITEMS: items,
    }
    return SilverTables(
        lambda table: make_table_df(spark, table, list(rows_by_table[table]))
    )


def make_bronze_df(spark: SparkSession, entity: str, contents: list) -> DataFrame:
    """Build a bronze DataFrame with sequential keys from 1, JSON-encoding non-string contents."""
    table = BRONZE_BY_ENTITY[entity]
    texts = [
        content if isinstance(content, str) else json.dumps(content)
        for content in contents
    ]
    rows = [
        {table.key[0]: key, "content": text} for key, text in enumerate(texts, start=1)
    ]
    return make_table_df(spark, table, rows)


def make_product(product_id, **fields) -> dict:
    """Build a valid product record."""
    base = {
        "id": product_id,
        "title": "Soap",
        "category": "bath",
        "brand": "Aube",
        "price": 10,
    }
    return base | fields


def make_cart_line(product_id, quantity=1, price=10, **fields) -> dict:
    """Build a cart line with totals computed from its quantity and price."""
    total = quantity * price
    amounts = {
        "quantity": quantity,
        "price": price,
        "total": total,
        "discountedTotal": total,
    }
    return {"id": product_id} | amounts | fields


def make_cart(cart_id, *lines, **fields) -> dict:
    """Build a cart record with header totals computed from its lines."""
    header = {
        "id": cart_id,
        "userId": 7,
        "total": sum(line["total"] for line in lines),
        "discountedTotal": sum(line["discountedTotal"] for line in lines),
        "totalProducts": len(lines),
        "totalQuantity": sum(line["quantity"] for line in lines),
    }
    return header | {"products": list(lines)} | fields


def make_response(
    payload_id: int, entity: str, records=(), hours: float = 0, **overrides
) -> dict:
    """Build a feed row for a successful response fetched `hours` after `BASE_FETCH_TIME`.

    `page_no` defaults to `payload_id`, so each response represents a separate page.
    """
    base = {
        "payload_id": payload_id,
        "entity": entity,
        "run_id": "day-1",
        "page_no": payload_id,
        "attempt": 1,
        "fetched_at": BASE_FETCH_TIME + timedelta(hours=hours),
        "http_status": 200,
        "body": json.dumps({entity: list(records)}, ensure_ascii=False),
    }
    return base | overrides


def make_feed_df(spark: SparkSession, *responses: dict) -> DataFrame:
    return make_table_df(spark, FEED_PAYLOADS, list(responses))
