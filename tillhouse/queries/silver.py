"""Silver layer queries: parsing bronze records, loading them and maintaining the loaded tables."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.feed import bronze
from tillhouse.feed.records import LINE_COLUMNS, explode_raw_lines
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import enrich, repair, silver, strict
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRONZE_BY_ENTITY,
    BRONZE_CARTS,
    BRONZE_PRODUCTS,
    ENTITIES,
    SILVER_BY_ENTITY,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    UNLOADABLE_RECORDS,
    Table,
)


def load_silver_products(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Upsert loadable bronze products into `silver_products` and return the table."""
    return _load_silver_table(
        TableFolder(spark, data_dir), "products", SILVER_PRODUCTS, run
    )


def load_silver_carts(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Upsert the headers of loadable bronze carts into `silver_carts` and return the table."""
    return _load_silver_table(TableFolder(spark, data_dir), "carts", SILVER_CARTS, run)


def load_silver_cart_items(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Upsert the merged bronze cart lines into `silver_cart_items` and return the table."""
    return _load_silver_table(
        TableFolder(spark, data_dir), "carts", SILVER_CART_ITEMS, run
    )


def quarantine_unloadable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze records that cannot be loaded into silver; return their reasons and fields."""
    source = TableFolder(spark, data_dir)
    warehouse = source.working_copy()
    steps = [
        partial(
            silver.set_aside,
            warehouse,
            table,
            bronze.parse_bronze(source.read(table), entity),
        )
        for entity, table in BRONZE_BY_ENTITY.items()
    ]
    run_concurrently(spark, *steps)
    return warehouse.read(UNLOADABLE_RECORDS).drop("content")


def explode_cart_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode bronze carts into typed, numbered lines without merging duplicates."""
    carts_df = TableFolder(spark, data_dir).read(BRONZE_CARTS)
    lines_df = explode_raw_lines(
        bronze.get_current_carts(carts_df, "user_id", "lines"), "user_id"
    )
    product_id_col, *value_cols = LINE_COLUMNS
    return lines_df.select("cart_id", "line_no", product_id_col, "user_id", *value_cols)


def enforce_constraints(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Try loading `raw` and `prepared` bronze batches into empty silver tables; report each result."""
    source = TableFolder(spark, data_dir)

    def try_load(table: Table, label: str, batch_df: DataFrame) -> DataFrame:
        warehouse = source.working_copy()
        warehouse.create(table)
        validation = strict.upsert_if_valid(warehouse, table, batch_df, run)
        return warehouse.read(table).agg(
            lit(table.name).alias("target_table"),
            lit(label).alias("batch"),
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in asdict(validation).items()
            ),
            lit(validation.acceptable).alias("loaded"),
            F.count("*").alias("stored_rows"),
        )

    def try_load_entity(entity: str) -> DataFrame:
        batch_builders = {"raw": strict.raw_batch, "prepared": silver.silver_batch}
        parsed_df = bronze.parse_bronze(source.read(BRONZE_BY_ENTITY[entity]), entity)
        with ScratchFolder(spark) as scratch:
            parsed_df = scratch.save(parsed_df.drop("record", "content"))
            steps = [
                partial(try_load, table, label, build_batch(parsed_df, table))
                for table in SILVER_BY_ENTITY[entity]
                for label, build_batch in batch_builders.items()
            ]
            return union_by_name(run_concurrently(spark, *steps))

    return union_by_name(
        run_concurrently(
            spark, *(partial(try_load_entity, entity) for entity in ENTITIES)
        )
    )


def warehouse_roundtrip(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | Database | None = None
) -> DataFrame:
    """Write `silver_products` to a warehouse or database and read it back."""
    source = TableFolder(spark, data_dir)
    warehouse = warehouse or source.working_copy()
    warehouse.create(SILVER_PRODUCTS)
    warehouse.replace(SILVER_PRODUCTS, source.silver.products)
    return warehouse.read(SILVER_PRODUCTS)


def sync_cart_items(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Merge bronze carts into `silver_cart_items`, including deletes, and return the changes."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        BRONZE_CARTS, SILVER_CART_ITEMS
    )
    return repair.sync_cart_items(warehouse, run)


def migrate_silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add physical attribute columns to `silver_products`; return them with ID, title and price."""
    warehouse = TableFolder(spark, data_dir).working_copy(
        BRONZE_PRODUCTS, SILVER_PRODUCTS
    )
    enrich.migrate_products(warehouse)
    migrated_df = warehouse.read(SILVER_PRODUCTS)
    return migrated_df.select(
        "product_id", "title", "price", *enrich.ADDED_PRODUCT_COLUMNS
    )


def extract_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reviews nested in bronze products into a separate silver table and return it."""
    warehouse = TableFolder(spark, data_dir).working_copy(BRONZE_PRODUCTS)
    enrich.extract_reviews(warehouse)
    return warehouse.read(enrich.SILVER_PRODUCT_REVIEWS)


def _load_silver_table(
    source: TableFolder, entity: str, table: Table, run: RunContext
) -> DataFrame:
    warehouse = source.working_copy(BRONZE_BY_ENTITY[entity], table)
    silver.load(warehouse, entity, run, tables=[table])
    return warehouse.read(table)
