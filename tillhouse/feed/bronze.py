"""Typed views of the bronze tables."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct

from tillhouse.feed import records
from tillhouse.functions import json_values
from tillhouse.functions.binding import with_struct_fields
from tillhouse.operators.rows import last_per_key, repartition_small_input
from tillhouse.tables import BRONZE_BY_ENTITY


def parse_bronze(
    bronze_df: DataFrame, entity: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse and validate every row of an entity's bronze table, renaming its key to `record_key`."""
    (key,) = BRONZE_BY_ENTITY[entity].key
    content_df = repartition_small_input(
        bronze_df.select(col(key).alias("record_key"), "content", *extra_columns)
    )
    return parse_contents(content_df, entity, "record_key")


def parse_contents(df: DataFrame, entity: str, key: str) -> DataFrame:
    """Parse and validate the JSON `content` column. Errors identify the row by its `key` column."""
    return records.parse_records(
        with_struct_fields(df, _parse_json_content(key)), entity
    )


def get_current_records(
    parsed_df: DataFrame, key: str, *columns: Column | str
) -> DataFrame:
    """Return the given columns of the loadable records, deduplicated by id.

    Deduplication uses the id in the JSON content, not the bronze key. If two records share an id,
    the one with the greater bronze key is kept.
    """
    loadable_df = records.filter_loadable(parsed_df).select(key, *columns, "record_key")
    return last_per_key(loadable_df, [key], ["record_key"]).drop("record_key")


def get_current_products(bronze_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `product_id` and the given columns per product. Columns may use the variant `record`."""
    return get_current_records(
        parse_bronze(bronze_df, "products"), "product_id", *columns
    )


def get_current_carts(bronze_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `cart_id` and the given columns, such as `lines` or `items`, per loadable cart."""
    return get_current_records(parse_bronze(bronze_df, "carts"), "cart_id", *columns)


@cache
def _parse_json_content(key: str) -> Column:
    json_text = json_values.quote_lossy_numbers(col("content"))
    return struct(
        json_values.parse(json_text, concat(lit("record "), key)).alias("record")
    )
