"""The audit trail: the log of all violations, and the quarantine of rejects."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from tillhouse.operators.rows import get_max_id, union_by_name, assign_surrogate_ids
from tillhouse.quality.rules import REJECT, VIOLATION_COLUMNS
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import QUALITY_CHECK_LOG, QUALITY_REJECTS, SILVER_TABLES, Table

COMPACTED_LOG = QUALITY_CHECK_LOG.widened({"copies": "bigint"})


def record(
    warehouse: Warehouse, violations: DataFrame, run_ids: Collection[str]
) -> None:
    """Write the violations that `QualityPolicy` found in these runs to both audit tables."""
    writers = (log_violations, quarantine_rejects)
    tasks = [partial(write, warehouse, violations, run_ids) for write in writers]
    run_concurrently(warehouse.spark, *tasks)


def log_violations(
    warehouse: Warehouse, violations: DataFrame, run_ids: Collection[str]
) -> None:
    """Log violations of any severity, replacing these runs' earlier entries for silver tables."""
    _replace_entries(warehouse, QUALITY_CHECK_LOG, violations, run_ids)


def quarantine_rejects(
    warehouse: Warehouse, violations: DataFrame, run_ids: Collection[str]
) -> None:
    """Replace these runs' `reject` entries for silver tables. The violating rows stay in silver."""
    rejects = violations.filter(col("severity") == REJECT)
    entries = rejects.withColumnRenamed("checked_at", "rejected_at")
    _replace_entries(warehouse, QUALITY_REJECTS, entries, run_ids)


def compact_log(warehouse: Warehouse) -> None:
    """Deduplicate log entries from replayed runs, keeping the entry with the smallest id.

    `copies` counts the original entries that each row represents, across all compactions.
    """
    dedup_key = ["run_id", "target_table", *VIOLATION_COLUMNS]
    compacted = (
        warehouse.read(COMPACTED_LOG)
        .groupBy(*dedup_key)
        .agg(
            F.min("id").alias("id"),
            min_by("checked_at", "id").alias("checked_at"),
            F.sum(coalesce("copies", lit(1))).alias("copies"),
        )
    )
    warehouse.replace(COMPACTED_LOG, compacted)


def _replace_entries(
    warehouse: Warehouse, table: Table, entries: DataFrame, run_ids: Collection[str]
) -> None:
    """Replace the silver entries of the given runs, overwriting only those runs' partitions.

    Each write stores the previous max id and the runs it wrote in the table metadata, so the next
    write only scans those runs for a higher id. After any other writer, all runs are scanned.
    """
    metadata = warehouse.notes(table)
    version = warehouse.version(table)
    last_write = (
        metadata
        if metadata.get("version") == version
        else {"id_before": 0, "run_ids": None}
    )
    max_id = max(
        last_write["id_before"],
        get_max_id(warehouse.read(table, last_write["run_ids"]), "id"),
    )
    targets_silver = col("target_table").isin(
        *(silver_table.name for silver_table in SILVER_TABLES)
    )
    non_silver_entries = warehouse.read(table, run_ids).filter(~targets_silver)
    merged = union_by_name(
        [non_silver_entries, table.conform(assign_surrogate_ids(entries, "id", max_id))]
    )
    metadata = {"version": version + 1, "id_before": max_id, "run_ids": list(run_ids)}
    warehouse.replace(table, merged, run_ids, metadata)
