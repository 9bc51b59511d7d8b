"""Parse product and cart records into typed columns and validate them for the silver layer.

Each record is parsed and validated within its own row, including merging duplicate cart lines.
This needs no shuffle and no state, so batch and streaming jobs share these functions.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.functions.binding import let, with_struct_fields
from tillhouse.functions.fields import (
    Field,
    extract_raw_fields,
    read_fields,
    cast_fields,
    with_parse_errors,
)
from tillhouse.functions.json_values import get_array_elements, is_object, get_variant
from tillhouse.functions.numbers import MONEY_TYPE, array_sum
from tillhouse.functions.text import join_distinct_sorted, names_where
from tillhouse.tables import SILVER_CART_ITEMS, SILVER_CARTS, SILVER_PRODUCTS, Table


def _build_fields(table: Table, column_mapping: Mapping[str, str]) -> tuple[Field, ...]:
    return tuple(
        Field(name, column, table.columns[column], column in table.required)
        for name, column in column_mapping.items()
    )


# Mappings from source JSON field names to silver columns.
PRODUCT_FIELDS = _build_fields(
    SILVER_PRODUCTS,
    {
        "id": "product_id",
        "title": "title",
        "category": "category",
        "brand": "brand",
        "sku": "sku",
        "price": "price",
        "discountPercentage": "discount_percentage",
        "rating": "rating",
        "stock": "stock",
        "availabilityStatus": "availability_status",
        "minimumOrderQuantity": "minimum_order_quantity",
        "meta.createdAt": "source_created_at",
        "meta.updatedAt": "source_updated_at",
    },
)
HEADER_FIELDS = _build_fields(
    SILVER_CARTS,
    {
        "id": "cart_id",
        "userId": "user_id",
        "total": "total",
        "discountedTotal": "discounted_total",
        "totalProducts": "total_products",
        "totalQuantity": "total_quantity",
    },
)
LINE_FIELDS = _build_fields(
    SILVER_CART_ITEMS,
    {
        "id": "product_id",
        "quantity": "quantity",
        "price": "unit_price",
        "discountPercentage": "discount_percentage",
        "total": "line_total",
        "discountedTotal": "line_discounted_total",
    },
)
TOP_LEVEL_FIELDS = {"products": PRODUCT_FIELDS, "carts": HEADER_FIELDS}
LINES_JSON_KEY = "products"
LINE_FIELD_PREFIX = f"{LINES_JSON_KEY}."

PRODUCT_COLUMNS = tuple(field.column for field in PRODUCT_FIELDS)
PRODUCT_VALUE_COLUMNS = tuple(name for name in PRODUCT_COLUMNS if name != "product_id")
HEADER_COLUMNS = tuple(field.column for field in HEADER_FIELDS)
LINE_COLUMNS = tuple(field.column for field in LINE_FIELDS)

# Line columns that are summed when a product appears on multiple lines, with the type of each sum.
# All other columns are aggregated with min.
SUMMED_COLUMN_TYPES = {
    "quantity": "bigint",
    "line_total": MONEY_TYPE,
    "line_discounted_total": MONEY_TYPE,
}


def parse_records(records: DataFrame, entity: str) -> DataFrame:
    """Parse the variant `record` into the entity's silver columns, plus `reason` and `fields`.

    `reason` is the reject reason and `fields` lists the invalid JSON fields; both are null for a
    loadable record. Carts also get two arrays: `lines`, as they appear in the record, and `items`,
    with one merged line per product. An error on any line rejects the whole cart.
    """
    # Projections use codegen, whereas lambdas and generators that contain them are interpreted.
    raw, typed, validated = _build_parsing_steps(entity)
    projected = records.withColumn("raw_fields", raw).withColumn("typed_fields", typed)
    return with_struct_fields(projected, validated).drop("raw_fields", "typed_fields")


def extract_loadable_elements(entity: str, *columns: str) -> Column:
    """Return the loadable records in a response's `array` as structs of `record_no` and `columns`."""

    def project_if_loadable(record: Column, index: Column) -> Column:
        values = [record[name].alias(name) for name in columns]
        return when(
            record["reason"].isNull(), struct((index + 1).alias("record_no"), *values)
        )

    return F.filter(transform(_parse_elements(entity), project_if_loadable), isnotnull)


def validate_elements(entity: str, key: str) -> Column:
    """Return the `record_id` and a `loadable` flag for each element of a response's `array`."""
    return transform(
        _parse_elements(entity),
        lambda record: struct(
            record[key].alias("record_id"), isnull(record["reason"]).alias("loadable")
        ),
    )


def filter_loadable(records: DataFrame) -> DataFrame:
    """Return the parsed records that passed silver validation."""
    return records.filter(col("reason").isNull())


def explode_merged_items(carts: DataFrame, *cart_columns: str) -> DataFrame:
    """Explode parsed carts into one row per merged line, keeping `cart_id` and `cart_columns`."""
    return carts.select("cart_id", *cart_columns, inline("items")).drop("unreadable")


def explode_raw_lines(carts: DataFrame, *cart_columns: str) -> DataFrame:
    """Explode parsed carts into one row per unmerged line, with a 1-based `line_no`."""
    lines = carts.select(
        "cart_id", *cart_columns, posexplode("lines").alias("place", "line")
    )
    line_columns = [f"line.{name}" for name in LINE_COLUMNS]
    return lines.select(
        "cart_id", (col("place") + 1).alias("line_no"), *cart_columns, *line_columns
    )


# Building these expressions takes thousands of JVM calls, so they are cached.
@cache
def _build_parsing_steps(entity: str) -> tuple[Column, Column, Column]:
    record = col("record")
    raw = col("raw_fields")
    fields = TOP_LEVEL_FIELDS[entity]
    top_level = with_parse_errors(raw, col("typed_fields"), fields)
    return (
        extract_raw_fields(record, fields),
        cast_fields(raw, fields),
        _validate_record(record, top_level, entity),
    )


@cache
def _parse_elements(entity: str) -> Column:
    return transform(
        get_array_elements(col("array")),
        lambda record: _validate_record(
            record, read_fields(record, TOP_LEVEL_FIELDS[entity]), entity
        ),
    )


def _validate_record(record: Column, own: Column, entity: str) -> Column:
    """Extend the typed top-level fields (`own`) with any cart lines and the reject reason."""
    return {"products": _validate_product, "carts": _validate_cart}[entity](record, own)


def _validate_product(record: Column, own: Column) -> Column:
    def validate(product: Column) -> Column:
        missing = names_where(_missing_field_conditions(product, PRODUCT_FIELDS))
        return _with_reject_reason(
            product, record, product["unreadable"], missing, lit(False)
        )

    return let(own, validate)


def _validate_cart(record: Column, header: Column) -> Column:
    path = f"$.{LINES_JSON_KEY}"

    def build_cart(lines: Column) -> Column:
        items = _merged(lines)
        return let(
            header,
            lambda cart: cart.withField("lines", lines).withField("items", items),
        )

    def validate(cart: Column) -> Column:
        items = cart["items"]
        line_errors = coalesce(flatten(items["unreadable"]), array())
        missing = _missing_field_conditions(cart, HEADER_FIELDS) | {
            LINE_FIELD_PREFIX + field.name: exists(items[field.column], isnull)
            for field in LINE_FIELDS
            if field.required
        }
        not_array = cart["lines"].isNull() & get_variant(record, path).isNotNull()
        parse_errors = concat(cart["unreadable"], line_errors)
        return _with_reject_reason(
            cart, record, parse_errors, names_where(missing), not_array
        )

    lines = transform(
        get_array_elements(record, path),
        lambda line: read_fields(line, LINE_FIELDS, LINE_FIELD_PREFIX),
    )
    return let(let(lines, build_cart), validate)


def _missing_field_conditions(
    values: Column, fields: Sequence[Field]
) -> dict[str, Column]:
    return {
        field.name: values[field.column].isNull() for field in fields if field.required
    }


def _with_reject_reason(
    values: Column,
    record: Column,
    parse_errors: Column,
    missing: Column,
    not_array: Column,
) -> Column:
    """Add the first applicable reject `reason` and its `fields` to the `values` struct."""

    def build_error(reason: str, fields: Column) -> Column:
        return array(lit(reason), fields)

    first_error = (
        when(~is_object(record), build_error("not_object", lit(None)))
        .when(not_array, build_error("not_array", lit(LINES_JSON_KEY)))
        .when(
            size(parse_errors) > 0,
            build_error("bad_value", join_distinct_sorted(parse_errors)),
        )
        .when(
            size(missing) > 0,
            build_error("missing_required", join_distinct_sorted(missing)),
        )
    )
    return let(
        first_error,
        lambda error: values.withField("reason", error[0]).withField(
            "fields", error[1]
        ),
    )


def _merged(lines: Column) -> Column:
    """Merge lines by product. Sorting makes duplicates adjacent, which keeps large carts cheap."""

    def merge_sorted(sorted_lines: Column) -> Column:
        def index_if_group_start(line: Column, index: Column) -> Column:
            same_product = line["product_id"].eqNullSafe(
                get(sorted_lines, index - 1)["product_id"]
            )
            return when((index == 0) | ~same_product, index)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(start: Column, group_index: Column) -> Column:
                end = coalesce(get(group_starts, group_index + 1), size(sorted_lines))
                return let(F.slice(sorted_lines, start + 1, end - start), _merge_lines)

            return transform(group_starts, merge_group)

        return let(
            F.filter(transform(sorted_lines, index_if_group_start), isnotnull),
            merge_groups,
        )

    has_duplicates = size(array_distinct(lines["product_id"])) < size(lines)
    return when(has_duplicates, let(sort_array(lines), merge_sorted)).otherwise(lines)


def _merge_lines(group: Column) -> Column:
    """Aggregate a product's lines into one. Sums that overflow their type go in `unreadable`."""
    values, overflows = [], {}
    for field in LINE_FIELDS:
        if field.column in SUMMED_COLUMN_TYPES:
            total = array_sum(group[field.column], SUMMED_COLUMN_TYPES[field.column])
            value = total.try_cast(field.kind)
            overflows[LINE_FIELD_PREFIX + field.name] = (
                value.isNull() & total.isNotNull()
            )
        else:
            value = array_min(group[field.column])
        values.append(value.alias(field.column))
    parse_errors = concat(flatten(group["unreadable"]), names_where(overflows))
    return struct(*values, parse_errors.alias("unreadable"))
