"""Daily job with two gates: extract volume checks before bronze and silver quality checks before gold."""

from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, when

from tillhouse.feed import monitoring
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.rows import last_per_key, union_by_name
from tillhouse.plans import daily, gold
from tillhouse.plans.ingest import ingest
from tillhouse.quality import gate
from tillhouse.quality.policy import DEFAULT_POLICY, QualityPolicy
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.database import Database
from tillhouse.sources.scratch import ScratchFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRONZE_CARTS,
    BRONZE_PRODUCTS,
    ENTITIES,
    EXTRACT_VOLUMES,
    GOLD_SALES_BY_CATEGORY,
    GOLD_TABLES,
    GOLD_TOP_PRODUCTS,
    QUALITY_VERDICTS,
    SILVER_CART_ITEMS,
    Table,
)

RUN_OUTCOMES = Table(
    "run_outcomes",
    {
        "run_id": "string",
        "products_verdict": "string",
        "carts_verdict": "string",
        "outcome": "string",
        "bronze_product_rows": "bigint",
        "bronze_cart_rows": "bigint",
        "silver_item_rows": "bigint",
        "served_run_id": "string",
        "served_ca_net": MONEY_TYPE,
        "served_top_net": MONEY_TYPE,
    },
    key=("run_id",),
    partition="run_id",
)


def run_guarded(
    warehouse: Warehouse,
    payloads: DataFrame,
    run: RunContext,
    policy: QualityPolicy = DEFAULT_POLICY,
    *,
    dashboard: Warehouse | Database | None = None,
    max_drift: float = monitoring.MAX_VOLUME_DRIFT,
    **options: Any,
) -> list[Row] | None:
    """Execute one daily run and return its verdicts. Raise `QualityGateError` if a gate fails.

    Each extract's size and verdict are stored first, and only passing extracts are ingested into
    bronze. Silver and gold are updated only if both extracts of the latest run pass. Gold is copied
    to `dashboard`, which defaults to `get_dashboard_warehouse`. `options` are passed to `run_daily`.
    """
    with ScratchFolder(warehouse.spark) as scratch:
        # Materialize once so the volume gate and both ingestions share a single scan of the responses.
        counted_df = scratch.save(monitoring.with_record_counts(payloads))
        volumes = _check_and_store_volumes(warehouse, counted_df, run, max_drift)
        passed_extracts = [
            f"{row.entity}/{row.run_id}"
            for row in volumes
            if row.verdict == gate.PASSED
        ]
        accepted_df = counted_df.filter(
            concat_ws("/", "entity", "run_id").isin(passed_extracts)
        )
        latest_run_id = max(row.run_id for row in volumes)
        try:
            monitoring.require_passed_volumes(
                row for row in volumes if row.run_id == latest_run_id
            )
        except monitoring.ExtractVolumeError:
            for entity in {row.entity for row in volumes if row.verdict == gate.PASSED}:
                ingest(warehouse, entity, accepted_df, run)
            raise
        verdicts = daily.run_daily(warehouse, accepted_df, run, policy, **options)

    if verdicts is not None:
        gate.require_passed(verdicts)
        sink = dashboard or get_dashboard_warehouse(warehouse)
        write_tasks = [
            partial(sink.replace, table, warehouse.read(table)) for table in GOLD_TABLES
        ]
        run_concurrently(warehouse.spark, *write_tasks)
    return verdicts


def get_dashboard_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the default dashboard store: a separate warehouse that receives only validated gold."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/dashboard")


def run_all_guarded(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_time: datetime,
    dashboard: Warehouse | Database | None = None,
) -> DataFrame:
    """Call `run_guarded` for every run in a feed, in order. A failed gate does not block later runs.

    Returns each run's outcome (`refused`, `gate_failed` or `published`), with the table row counts
    and dashboard revenue after that run.
    """
    dashboard = dashboard or get_dashboard_warehouse(warehouse)
    dashboard.create(*GOLD_TABLES)
    last_loaded_run_id = None
    for (run_id,) in sorted(payloads.select("run_id").distinct().collect()):
        run_payloads = payloads.filter(col("run_id") == run_id)
        try:
            run_guarded(
                warehouse,
                run_payloads,
                RunContext(run_id, run_time),
                dashboard=dashboard,
            )
            outcome = "published"
        except monitoring.ExtractVolumeError:
            outcome = "refused"
        except gate.QualityGateError:
            outcome = "gate_failed"
        if outcome != "refused":
            last_loaded_run_id = run_id
        summary_df = _summarize_run_state(
            warehouse, dashboard, run_id, outcome, last_loaded_run_id
        )
        warehouse.replace(RUN_OUTCOMES, summary_df, [run_id])
    return warehouse.read(RUN_OUTCOMES)


def _check_and_store_volumes(
    warehouse: Warehouse, payloads: DataFrame, run: RunContext, max_drift: float
) -> list[Row]:
    """Check extract volumes against the stored history. Empty input counts as two empty extracts."""
    run_ids = [run_id for (run_id,) in payloads.select("run_id").distinct().collect()]
    if run_ids:
        sizes_df = monitoring.compute_extract_sizes(payloads)
    else:
        empty_extracts = [
            (entity, run.run_id, 0, None, None, None) for entity in ENTITIES
        ]
        run_ids = [run.run_id]
        sizes_df = EXTRACT_VOLUMES.of_values(warehouse.spark, empty_extracts)
    combined_df = union_by_name(
        [warehouse.read(EXTRACT_VOLUMES), sizes_df.withColumn("is_new", lit(True))]
    )
    history_df = last_per_key(combined_df, EXTRACT_VOLUMES.key, ["is_new"])
    warehouse.replace(
        EXTRACT_VOLUMES, monitoring.evaluate_volumes(history_df, max_drift)
    )
    return warehouse.read(EXTRACT_VOLUMES).filter(col("run_id").isin(run_ids)).collect()


def _get_line_count(warehouse: Warehouse, last_loaded_run_id: str | None) -> DataFrame:
    """Return the `silver_cart_items` row count, reusing the last load's quality gate count if any."""
    if last_loaded_run_id is None:
        return warehouse.read(SILVER_CART_ITEMS).agg(count("*"))
    verdicts_df = warehouse.read(QUALITY_VERDICTS, [last_loaded_run_id])
    return verdicts_df.filter(col("target_table") == SILVER_CART_ITEMS.name).select(
        "total_rows"
    )


def _summarize_run_state(
    warehouse: Warehouse,
    dashboard: Warehouse | Database,
    run_id: str,
    outcome: str,
    last_loaded_run_id: str | None,
) -> DataFrame:
    volumes_df = warehouse.read(EXTRACT_VOLUMES).filter(col("run_id") == run_id)
    verdict_columns = [
        when(col("entity") == entity, col("verdict")).alias(f"{entity}_verdict")
        for entity in ENTITIES
    ]
    metrics_df = union_by_name(
        [
            volumes_df.select("run_id", *verdict_columns),
            warehouse.read(BRONZE_PRODUCTS).agg(
                count("*").alias("bronze_product_rows")
            ),
            warehouse.read(BRONZE_CARTS).agg(count("*").alias("bronze_cart_rows")),
            _get_line_count(warehouse, last_loaded_run_id).toDF("silver_item_rows"),
            dashboard.read(GOLD_SALES_BY_CATEGORY).agg(
                F.sum("ca_net").alias("served_ca_net")
            ),
            dashboard.read(GOLD_TOP_PRODUCTS).agg(
                F.sum("ca_net").alias("served_top_net")
            ),
        ]
    )
    return metrics_df.agg(
        *(F.max(name).alias(name) for name in metrics_df.columns),
        lit(outcome).alias("outcome"),
        lit(gold.get_published_run_id(warehouse)).alias("served_run_id"),
    )
