"""Enrich silver with fields stored only in bronze, without refetching from the source."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    posexplode,
    struct,
    transform,
    when,
)

from tillhouse.feed import bronze
from tillhouse.functions.fields import Field, read_field
from tillhouse.functions.json_values import get_array_elements, is_object
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BRONZE_PRODUCTS, SILVER_PRODUCTS, Table

PHYSICAL_FIELDS = (
    Field("meta.barcode", "barcode", "string"),
    Field("weight", "weight", "decimal(10,2)"),
    Field("dimensions.width", "width", "decimal(10,2)"),
    Field("dimensions.height", "height", "decimal(10,2)"),
    Field("dimensions.depth", "depth", "decimal(10,2)"),
)
ADDED_PRODUCT_COLUMNS = {field.column: field.kind for field in PHYSICAL_FIELDS} | {
    "image_count": "int"
}

REVIEW_FIELDS = (
    Field("rating", "rating", "int"),
    Field("date", "reviewed_at", "timestamp"),
    Field("comment", "review_text", "string"),
    Field("reviewerName", "reviewer_name", "string"),
)
SILVER_PRODUCT_REVIEWS = Table(
    "silver_product_reviews",
    {"product_id": "bigint", "review_no": "int"}
    | {f.column: f.kind for f in REVIEW_FIELDS},
    key=("product_id", "review_no"),
)


def migrate_products(warehouse: Warehouse) -> list[str]:
    """Add barcode, weight, dimensions and image count to the product table; return the added columns.

    Existing columns are left unchanged, so rerunning the migration is a no-op.
    A value is null if it cannot be parsed or the product has no loadable bronze record.
    """
    products_df = warehouse.read(SILVER_PRODUCTS)
    missing_columns = [
        name for name in ADDED_PRODUCT_COLUMNS if name not in products_df.columns
    ]
    if missing_columns:
        record = col("record")
        column_exprs = {field.column: _read(record, field) for field in PHYSICAL_FIELDS}
        column_exprs["image_count"] = array_size(
            get_array_elements(record, "$.images")
        ).alias("image_count")
        enrichment_df = bronze.get_current_products(
            warehouse.read(BRONZE_PRODUCTS),
            *(column_exprs[name] for name in missing_columns)
        )
        migrated_table = SILVER_PRODUCTS.widened(ADDED_PRODUCT_COLUMNS)
        warehouse.replace(
            migrated_table, products_df.join(enrichment_df, "product_id", "left")
        )
    return missing_columns


def extract_reviews(warehouse: Warehouse) -> None:
    """Rebuild `silver_product_reviews` with one row per object in each product's `reviews` array.

    `review_no` is the 1-based array position. An unparseable value nulls only its own column.
    """

    def parse_review(review: Column) -> Column:
        return when(
            is_object(review), struct(*(_read(review, f) for f in REVIEW_FIELDS))
        )

    parsed_reviews = transform(
        get_array_elements(col("record"), "$.reviews"), parse_review
    ).alias("reviews")
    reviews_df = (
        bronze.get_current_products(warehouse.read(BRONZE_PRODUCTS), parsed_reviews)
        .select("product_id", posexplode("reviews").alias("place", "review"))
        .filter(isnotnull("review"))
        .select("product_id", (col("place") + 1).alias("review_no"), "review.*")
    )
    warehouse.replace(SILVER_PRODUCT_REVIEWS, reviews_df)


def _read(record: Column, field: Field) -> Column:
    return read_field(record, field.name, field.kind).alias(field.column)
