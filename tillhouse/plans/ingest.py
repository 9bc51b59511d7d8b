"""Ingestion: validate and land the source's responses, then upsert their records into bronze."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from tillhouse.feed.payloads import (
    FEED_ORDER,
    STATUS_OK,
    is_validated,
    filter_by_entity,
    deduplicate_pages,
    find_duplicate_pages,
    validate_responses,
)
from tillhouse.functions.times import to_utc_ntz
from tillhouse.operators.rows import last_per_key, union_by_name
from tillhouse.run import RunContext
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse, collect_partition_names
from tillhouse.tables import BRONZE_BY_ENTITY, FEED_REJECTS, Table


@dataclass(frozen=True)
class IngestReport:
    """Counts of records ingested (including duplicates) and elements rejected for a missing id."""

    entity: str
    records: int
    set_aside: int


def land(warehouse: Warehouse, entity: str, payloads: DataFrame) -> LandingZone:
    """Land each page's last valid response. `payloads` must include every attempt of its runs."""
    landing = LandingZone(warehouse, entity)
    with ScratchFolder(warehouse.spark) as scratch:
        _land_pages(landing, _validate_payloads(payloads, entity, scratch), scratch)
    return landing


def ingest(
    warehouse: Warehouse, entity: str, payloads: DataFrame, run: RunContext
) -> IngestReport:
    """Land one entity's responses and upsert the raw records into its bronze table.

    Records are deduplicated by id, keeping the last in feed order. An existing row keeps its
    `loaded_at`, and is left unchanged if its key is not in the feed or it came from a later run,
    so a replay never overwrites newer data. Invalid responses and elements without a parseable id
    go to `feed_rejects`. Each run is landed in full, so `payloads` must include every attempt of
    its runs.

    Already validated responses are not revalidated. They should be materialized, because several
    steps read them.
    """
    table = BRONZE_BY_ENTITY[entity]
    landing = LandingZone(warehouse, entity)
    warehouse.create(table)
    with ScratchFolder(warehouse.spark) as scratch:
        responses = _validate_payloads(payloads, entity, scratch)
        landed_runs = _land_pages(landing, responses, scratch)
        with cached(landing.elements(landed_runs)) as elements:
            # Counting populates the cache. Otherwise each concurrent step would read the files.
            record_count, element_count = elements.agg(
                count("record_id"), count("*")
            ).first()
            rejects = build_feed_rejects(responses, elements)
            run_concurrently(
                warehouse.spark,
                lambda: _upsert_records(warehouse, table, elements, run),
                lambda: warehouse.replace(
                    FEED_REJECTS,
                    rejects,
                    collect_partition_names(responses, FEED_REJECTS),
                ),
            )
    return IngestReport(entity, record_count, element_count - record_count)


def read_bronze_for_runs(
    warehouse: Warehouse, entity: str, run_ids: Collection[str]
) -> DataFrame:
    """Return the bronze rows ingested by the given runs."""
    return warehouse.read(BRONZE_BY_ENTITY[entity]).filter(
        col("run_id").isin(list(run_ids))
    )


def to_bronze_rows(elements: DataFrame, table: Table, run: RunContext) -> DataFrame:
    """Filter to the landed elements that have an id, and add the bronze key and `loaded_at`."""
    records = elements.filter(isnotnull("record_id"))
    return records.withColumns(
        {table.key[0]: col("record_id"), "loaded_at": to_utc_ntz(run.now)}
    )


def build_feed_rejects(responses: DataFrame, elements: DataFrame) -> DataFrame:
    """Build `feed_rejects` rows from responses that failed validation and elements with no id."""
    lineage_columns = ["payload_id", "entity", "run_id"]
    invalid_responses = responses.filter(col("status") != STATUS_OK).select(
        *lineage_columns, col("status").alias("reason"), col("body").alias("content")
    )
    elements_without_id = elements.filter(isnull("record_id")).select(
        *lineage_columns, "record_no", lit("no_id").alias("reason"), "content"
    )
    return FEED_REJECTS.conform(
        union_by_name([invalid_responses.distinct(), elements_without_id])
    )


def _validate_payloads(
    payloads: DataFrame, entity: str, scratch: ScratchFolder
) -> DataFrame:
    """Validate and materialize an entity's responses, unless they are already validated.

    Spark does not reliably match their plan to a cached one, and each cache miss reparses every body.
    """
    entity_payloads = filter_by_entity(payloads, entity)
    return (
        entity_payloads
        if is_validated(entity_payloads)
        else scratch.save(validate_responses(entity_payloads))
    )


def _land_pages(
    landing: LandingZone, responses: DataFrame, scratch: ScratchFolder
) -> list[str]:
    return landing.land(
        deduplicate_pages(responses, scratch.save(find_duplicate_pages(responses)))
    )


def _upsert_records(
    warehouse: Warehouse, table: Table, elements: DataFrame, run: RunContext
) -> None:
    records = to_bronze_rows(elements, table, run).select(*table.columns, "page_no")
    latest = last_per_key(records, table.key, FEED_ORDER)
    warehouse.upsert(
        table, latest, refresh=table.columns.keys() - {"loaded_at"}, version="run_id"
    )
