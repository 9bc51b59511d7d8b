"""Backfill a new warehouse with all daily runs of a feed in a single job.

The result matches calling `run_daily` for each run in order, but every table is written once. Each
version of a silver row carries the span of runs for which it was valid and is validated once. Only
its violations are repeated for each of those runs.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    first,
    greatest,
    isnotnull,
    lit,
    when,
)

from tillhouse.feed import bronze
from tillhouse.feed.payloads import FEED_ORDER
from tillhouse.feed.records import explode_merged_items, filter_loadable
from tillhouse.operators import spans
from tillhouse.operators.rows import last_per_key, union_by_name
from tillhouse.plans import gold, silver
from tillhouse.plans.ingest import ingest
from tillhouse.quality import audit, gate, over_time
from tillhouse.quality.policy import DEFAULT_POLICY, QualityPolicy
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.scratch import saved, scratch_owner
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRONZE_BY_ENTITY,
    CORE_TABLES,
    ENTITIES,
    IMMUTABLE_PRODUCT_COLUMNS,
    GOLD_HISTORY,
    QUALITY_VERDICTS,
    SILVER_BY_ENTITY,
    SILVER_CART_ITEMS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
    SilverTables,
    Table,
)


class Timeline(NamedTuple):
    """A silver table's row `versions` and all rows `supplied` by bronze, including unchanged ones."""

    versions: DataFrame
    supplied: DataFrame


def backfill(
    warehouse: Warehouse,
    payloads: DataFrame,
    run_time: datetime,
    policy: QualityPolicy = DEFAULT_POLICY,
) -> None:
    """Process every `run_id` in the feed in order. A failed quality gate does not block later runs.

    Bronze and silver reflect the last run, and gold the last run that passed. Violations and
    verdicts are stored per run ID. Silver is built from the feed only.
    """
    spark = warehouse.spark
    warehouse.create(*CORE_TABLES)
    run_ids = sorted(
        run_id for (run_id,) in payloads.select("run_id").distinct().collect()
    )
    runs = [RunContext(run_id, run_time) for run_id in run_ids]
    if not runs:
        return

    with scratch_owner():
        ingest_tasks = [
            partial(_ingest_entity, warehouse, entity, payloads, runs)
            for entity in ENTITIES
        ]
        timelines = ChainMap(*run_concurrently(spark, *ingest_tasks))
        history = SilverTables(lambda table: timelines[table].versions)
        violations_df = saved(over_time.violations(history, runs, policy))
        line_totals_df = saved(_aggregate_line_spans(history))
        verdicts_df = _compute_run_verdicts(
            timelines, line_totals_df, violations_df, runs, policy
        )
        final_snapshot = over_time.get_silver_snapshot(
            history, len(runs) - 1, runs[-1]
        ).by_name()
        run_concurrently(
            spark,
            *(
                partial(warehouse.replace, table, final_snapshot[table.name])
                for table in SILVER_TABLES
            ),
            partial(audit.record, warehouse, violations_df, run_ids),
            partial(warehouse.replace, QUALITY_VERDICTS, verdicts_df, run_ids),
        )
        _publish_gold_history(warehouse, history, line_totals_df, runs)


def _ingest_entity(
    warehouse: Warehouse, entity: str, payloads: DataFrame, runs: Sequence[RunContext]
) -> dict[Table, Timeline]:
    """Ingest an entity's full feed and return the timelines of its silver tables."""
    ingest(warehouse, entity, payloads, runs[-1])
    bronze_table = BRONZE_BY_ENTITY[entity]
    end = len(runs)
    records = LandingZone(warehouse, entity).elements().filter(isnotnull("record_id"))
    records = records.select(
        col("record_id").alias("record_key"), "content", *FEED_ORDER
    )
    step = array_position(lit([run.run_id for run in runs]), col("run_id")) - 1
    deduplicated_df = last_per_key(
        records, ["record_key", "run_id"], FEED_ORDER
    ).select("record_key", "content", step.cast("int").alias("since"))
    # Drop unchanged redeliveries first so that each record version is parsed only once.
    versions_df = spans.versions(deduplicated_df, ["record_key"], end)
    typed_df = saved(
        silver.prune_typed_bronze(
            bronze.parse_contents(versions_df, entity, "record_key")
        )
    )

    silver_tables = SILVER_BY_ENTITY[entity]
    _, *timelines = run_concurrently(
        warehouse.spark,
        partial(silver.set_aside, warehouse, bronze_table, spans.at(typed_df, end - 1)),
        *(
            partial(_build_timeline, filter_loadable(typed_df), table, end)
            for table in silver_tables
        ),
    )
    return dict(zip(silver_tables, timelines, strict=True))


def _build_timeline(records: DataFrame, table: Table, end: int) -> Timeline:
    if table == SILVER_CART_ITEMS:
        records = explode_merged_items(records, "user_id", *spans.SPAN_COLUMNS)
    key_window = Window.partitionBy(*table.key).orderBy("since")
    immutable_columns = IMMUTABLE_PRODUCT_COLUMNS if table == SILVER_PRODUCTS else ()
    columns = [
        first(name).over(key_window).alias(name) if name in immutable_columns else name
        for name in table.columns
        if name in records.columns
    ]
    versions_df = spans.versions(records.select(*columns, "since"), table.key, end)
    return Timeline(saved(versions_df), records)


def _aggregate_line_spans(history: SilverTables) -> DataFrame:
    """Aggregate cart lines by span, for computing each run's row count and revenue.

    Gold includes a line from `sold_since` on, which is null if its product is unknown for the whole span.
    """
    sold_since = when(
        col("known_since") < col("until"), greatest("since", "known_since")
    )
    lines_df = over_time.with_known_since(history)
    return lines_df.groupBy(*spans.SPAN_COLUMNS, sold_since.alias("sold_since")).agg(
        count("*").alias("total_rows"),
        F.sum("line_discounted_total").alias("net"),
        count("line_discounted_total").alias("amounts"),
    )


def _compute_run_verdicts(
    timelines: Mapping[Table, Timeline],
    line_totals_df: DataFrame,
    violations_df: DataFrame,
    runs: Sequence[RunContext],
    policy: QualityPolicy,
) -> DataFrame:
    def build_row_counts(table: Table, timeline: Timeline) -> DataFrame:
        metric_dfs = {
            "total_rows": timeline.versions,
            "upserted_rows": timeline.supplied,
        }
        metric_dfs = {
            name: df.withColumn(name, lit(1)) for name, df in metric_dfs.items()
        }
        if table == SILVER_CART_ITEMS:
            metric_dfs["total_rows"] = line_totals_df
        counts_df = union_by_name(
            df.select(*spans.SPAN_COLUMNS, name) for name, df in metric_dfs.items()
        )
        return counts_df.withColumn("target_table", lit(table.name))

    totals_df = over_time.compute_table_totals(
        union_by_name(build_row_counts(*entry) for entry in timelines.items()),
        len(runs),
        [table.name for table in timelines],
        total_rows=col("total_rows"),
        upserted_rows=col("upserted_rows"),
    )
    key = list(QUALITY_VERDICTS.key)
    run_counts_df = saved(over_time.explode_by_run(totals_df, runs))
    verdicts_df = gate.compute_verdicts_by_key(
        key, violations_df, run_counts_df, policy.max_reject_rate
    )
    return verdicts_df.join(run_counts_df.drop("total_rows"), key).withColumn(
        "checked_at", runs[0].now
    )


def _publish_gold_history(
    warehouse: Warehouse,
    history: SilverTables,
    line_totals_df: DataFrame,
    runs: Sequence[RunContext],
) -> None:
    """Publish gold as of the last passing run and record the state of gold after each run."""
    verdicts = warehouse.read(QUALITY_VERDICTS).select("run_id", "verdict").collect()
    failed_run_ids = {run_id for run_id, verdict in verdicts if verdict != gate.PASSED}
    revenue_by_run = _compute_net_revenue_by_run(line_totals_df, runs)
    last_passed = None
    gold_state = (None, None)
    gold_history = []
    for step, run in enumerate(runs):
        if run.run_id not in failed_run_ids:
            last_passed = (step, run)
            gold_state = (run.run_id, revenue_by_run[run.run_id])
        gold_history.append((run.run_id, *gold_state))
    if last_passed:
        gold.publish_gold(
            warehouse,
            last_passed[1],
            over_time.get_silver_snapshot(history, *last_passed),
        )
    gold_history_df = GOLD_HISTORY.of_values(warehouse.spark, gold_history)
    warehouse.replace(GOLD_HISTORY, gold_history_df, parts=revenue_by_run.keys())


def _compute_net_revenue_by_run(
    line_totals_df: DataFrame, runs: Sequence[RunContext]
) -> dict:
    """Map each run ID to the net revenue that gold would report across all categories."""
    sold_df = line_totals_df.filter(isnotnull("sold_since")).withColumn(
        "since", col("sold_since")
    )
    totals_df = over_time.compute_table_totals(
        sold_df, len(runs), net=col("net"), amounts=col("amounts")
    )
    revenue = when(col("amounts") > 0, col("net"))
    return dict(
        over_time.explode_by_run(totals_df, runs).select("run_id", revenue).collect()
    )
