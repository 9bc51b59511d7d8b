"""Feed queries: validate, land and monitor responses, and ingest them into bronze."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size

from tillhouse.feed import accounting, monitoring
from tillhouse.feed.payloads import build_validation_report
from tillhouse.functions import json_values
from tillhouse.plans import ingest
from tillhouse.queries import DEFAULT_RUN
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.folder import TableFolder
from tillhouse.sources.landing import LandingZone
from tillhouse.tables import BRONZE_BY_ENTITY, ENTITIES, FEED_PAYLOADS


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as valid or rejected, with the rejection reason."""
    return build_validation_report(TableFolder(spark, data_dir).read(FEED_PAYLOADS))


def land_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest valid response for each page and return its stored size and checksum."""
    products_zone, carts_zone = _land_all(TableFolder(spark, data_dir))
    bodies_df = products_zone.bodies().union(carts_zone.bodies())
    return bodies_df.select(
        "entity",
        "run_id",
        "page_no",
        "payload_id",
        "tries",
        octet_length("body").cast("bigint").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def scan_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the responses and read the envelope files back, one row per element."""
    products_zone, carts_zone = _land_all(TableFolder(spark, data_dir))
    elements_df = products_zone.elements().union(carts_zone.elements())
    member_count = size(
        json_values.get_object_members(json_values.parse(col("content")))
    ).alias("members")
    return elements_df.select(
        "payload_id",
        "record_no",
        "entity",
        "run_id",
        "record_id",
        member_count,
        "content",
    )


def ingest_products(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Land the product feed, upsert it into `bronze_products` and return that table."""
    return _ingest_and_read_bronze(TableFolder(spark, data_dir), "products", run)


def ingest_carts(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Land the cart feed, upsert it into `bronze_carts` and return that table."""
    return _ingest_and_read_bronze(TableFolder(spark, data_dir), "carts", run)


def bronze_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run's extract is empty or drifts too far in size from the previous one."""
    return monitoring.check_volume(TableFolder(spark, data_dir).read(FEED_PAYLOADS))


def feed_record_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered records by outcome: loaded into silver, superseded or rejected."""
    return accounting.reconcile_record_counts(
        TableFolder(spark, data_dir).read(FEED_PAYLOADS)
    )


def lost_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that never received a valid response."""
    return monitoring.find_failed_pages(
        TableFolder(spark, data_dir).read(FEED_PAYLOADS)
    )


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON paths and types seen in each run, and when each first appeared."""
    return monitoring.detect_schema_drift(
        TableFolder(spark, data_dir).read(FEED_PAYLOADS)
    )


def completeness_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each optional product field is missing, flagging sudden increases."""
    return monitoring.detect_completeness_drift(
        TableFolder(spark, data_dir).read(FEED_PAYLOADS)
    )


def _land_all(source: TableFolder) -> list[LandingZone]:
    warehouse = source.working_copy()
    payloads_df = source.read(FEED_PAYLOADS)
    tasks = [
        partial(ingest.land, warehouse, entity, payloads_df) for entity in ENTITIES
    ]
    return run_concurrently(source.spark, *tasks)


def _ingest_and_read_bronze(
    source: TableFolder, entity: str, run: RunContext
) -> DataFrame:
    table = BRONZE_BY_ENTITY[entity]
    warehouse = source.working_copy(table)
    ingest.ingest(warehouse, entity, source.read(FEED_PAYLOADS), run)
    return warehouse.read(table).drop("fetched_at", "run_id")
