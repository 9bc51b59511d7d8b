"""Daily pipeline: load responses into bronze and silver, then publish gold if the quality gates pass."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.operators.rows import union_by_name
from tillhouse.plans import gold, silver
from tillhouse.plans.ingest import read_bronze_for_runs, ingest
from tillhouse.quality import gate
from tillhouse.quality.policy import DEFAULT_POLICY, QualityPolicy
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CORE_TABLES,
    ENTITIES,
    GOLD_HISTORY,
    GOLD_SALES_BY_CATEGORY,
    QUALITY_VERDICTS,
    Table,
)

# A run's load steps, in order. Products and carts are independent and load concurrently.
LOAD_STEPS = ("bronze_products", "bronze_carts", "silver_products", "silver_carts")

# The column summed as each table's control total when reconciling two warehouses.
CONTROL_COLUMNS = {
    "silver_products": "price",
    "silver_carts": "discounted_total",
    "silver_cart_items": "line_discounted_total",
    "gold_sales_by_category": "ca_net",
    "gold_top_products": "ca_net",
}


class RunCheckpoint:
    """Persists the completed load steps of the current run so that a restart can skip them."""

    def __init__(self, warehouse: Warehouse, run: RunContext, resume: bool) -> None:
        self._folder = warehouse.folder("journal")
        self._lock = Lock()
        latest_state = self._folder.latest()
        if not resume or latest_state.properties.get("run_id") != run.run_id:
            self._folder.publish(latest_state, {}, run_id=run.run_id, finished={})

    @property
    def finished(self) -> Mapping[str, Any]:
        """The results of the completed steps, keyed by step name."""
        return self._folder.latest().properties["finished"]

    def once(self, name: str, step: Callable[[], Any]) -> None:
        """Execute a step and checkpoint its result, unless it already completed in this run."""
        if name not in self.finished:
            result = step()
            with self._lock:
                finished = {**self.finished, name: result}
                self._folder.publish(self._folder.latest(), {}, finished=finished)

    def close(self) -> None:
        """Mark the run as complete, so that rerunning it starts from the first step."""
        self._folder.publish(self._folder.latest(), {}, run_id=None)


def run_daily(
    warehouse: Warehouse,
    payloads: DataFrame,
    run: RunContext,
    policy: QualityPolicy = DEFAULT_POLICY,
    *,
    delivered_only: bool = False,
    stop_after: str | None = None,
    resume: bool = True,
) -> list[Row] | None:
    """Load responses through every layer and return the verdicts for the three silver tables.

    If a quality gate fails, gold keeps the data from the last passing run.

    By default, silver is loaded from all of bronze. With `delivered_only`, it is loaded
    incrementally from the runs that landed since its last daily load, producing the same values.

    `stop_after` names one of `LOAD_STEPS` and stops the run after that step, returning None.
    Restarting a stopped or crashed run skips its completed steps; pass `resume=False` if its input
    has changed.
    """
    enabled_steps = (
        LOAD_STEPS
        if stop_after is None
        else LOAD_STEPS[: LOAD_STEPS.index(stop_after) + 1]
    )
    warehouse.create(*CORE_TABLES)
    checkpoint = RunCheckpoint(warehouse, run, resume)

    def load_bronze(entity: str) -> dict[str, Any]:
        return asdict(ingest(warehouse, entity, payloads, run))

    def load_silver(entity: str) -> dict[str, int]:
        landing = LandingZone(warehouse, entity)
        bronze_df = (
            read_bronze_for_runs(warehouse, entity, landing.pending())
            if delivered_only
            else None
        )
        upsert_counts = silver.load(warehouse, entity, run, bronze_rows=bronze_df)
        landing.mark_loaded()
        return upsert_counts

    def load_entity(entity: str) -> None:
        for name, step in {
            f"bronze_{entity}": load_bronze,
            f"silver_{entity}": load_silver,
        }.items():
            if name in enabled_steps:
                checkpoint.once(name, partial(step, entity))

    run_concurrently(
        warehouse.spark, *(partial(load_entity, entity) for entity in ENTITIES)
    )
    if stop_after is not None:
        return None
    upsert_counts = (
        checkpoint.finished["silver_products"] | checkpoint.finished["silver_carts"]
    )
    verdicts = silver.check_silver(warehouse, run, policy, upsert_counts)
    publish_if_passed(warehouse, run, verdicts)
    checkpoint.close()
    return verdicts


def publish_if_passed(
    warehouse: Warehouse, run: RunContext, verdicts: Iterable[Row]
) -> None:
    """Rebuild gold if all three silver tables passed. Record the state of gold either way."""
    if gate.all_passed(verdicts):
        gold.publish_gold(warehouse, run)
    gold_state_df = warehouse.read(GOLD_SALES_BY_CATEGORY).agg(
        lit(run.run_id).alias("run_id"),
        lit(gold.get_published_run_id(warehouse)).alias("gold_run_id"),
        F.sum("ca_net").alias("gold_ca_net"),
    )
    warehouse.replace(GOLD_HISTORY, gold_state_df, parts=[run.run_id])


def get_run_history(warehouse: Warehouse) -> DataFrame:
    """Return each completed run's verdicts joined with the state of gold after that run."""
    return warehouse.read(QUALITY_VERDICTS).join(warehouse.read(GOLD_HISTORY), "run_id")


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total for each of the nine core tables."""

    def summarize_table(table: Table) -> DataFrame:
        column = CONTROL_COLUMNS.get(table.name)
        return warehouse.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            (F.sum(column) if column else lit(None))
            .cast(MONEY_TYPE)
            .alias("control_total"),
        )

    return union_by_name(summarize_table(table) for table in CORE_TABLES)
