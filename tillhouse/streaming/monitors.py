"""Small operational monitoring tables, built with stateful streaming aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, window

from tillhouse.feed.payloads import STATUS_OK, classify_responses, element_count
from tillhouse.functions.numbers import sum_or_zero
from tillhouse.functions.text import join_distinct_sorted
from tillhouse.operators.rows import union_by_name
from tillhouse.operators.upsert import upsert
from tillhouse.quality.rules import BLOCKING
from tillhouse.run import RunContext
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.job import StreamJob
from tillhouse.tables import Table

# Without a watermark the state grows unbounded, so use RocksDB to keep it off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

FEED_HEALTH = Table(
    "feed_health",
    {
        "entity": "string",
        "hour_start": "timestamp",
        "payloads": "bigint",
        "retries": "bigint",
        "refused": "bigint",
        "elements": "bigint",
    },
    key=("entity", "hour_start"),
)
GATE_ALERTS = Table(
    "gate_alerts",
    {
        "run_id": "string",
        "target_table": "string",
        "violations": "bigint",
        "blocking_rules": "string",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
    },
    key=("run_id", "target_table"),
)


def feed_health_stream(warehouse: Warehouse, payloads: DataFrame) -> StreamJob:
    """Maintain `feed_health`: response, retry, reject and element counts per feed and UTC hour."""
    hourly_metrics = (
        classify_responses(payloads)
        .withColumn("elements", element_count())
        .select("payload_id", "entity", "fetched_at", "attempt", "status", "elements")
        .dropDuplicates(["payload_id"])
        .groupBy("entity", window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("payloads"),
            count_if(col("attempt") > 1).alias("retries"),
            count_if(col("status") != STATUS_OK).alias("refused"),
            sum_or_zero("elements", "bigint").alias("elements"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    return _build_upsert_job(warehouse, FEED_HEALTH, hourly_metrics)


def gate_alerts_stream(warehouse: Warehouse, quality_log: DataFrame) -> StreamJob:
    """Maintain `gate_alerts`: one row per run and table with a logged blocking violation.

    Replaying a run extends the alert's time range but doesn't increase its violation count.
    """
    blocking_violations = quality_log.filter(col("severity") == BLOCKING)
    violation_key = [*GATE_ALERTS.key, "rule_name", "entity_key"]
    distinct_violations = (
        blocking_violations.select(*violation_key).dropDuplicates().drop("entity_key")
    )
    check_times = blocking_violations.select(*GATE_ALERTS.key, "checked_at")
    alerts = (
        union_by_name([distinct_violations, check_times])
        .groupBy(*GATE_ALERTS.key)
        .agg(
            count("rule_name").alias("violations"),
            join_distinct_sorted(collect_set("rule_name"), ", ").alias(
                "blocking_rules"
            ),
            F.min("checked_at").alias("first_seen_at"),
            F.max("checked_at").alias("last_seen_at"),
        )
    )
    return _build_upsert_job(warehouse, GATE_ALERTS, alerts)


def _build_upsert_job(
    warehouse: Warehouse, table: Table, aggregated_df: DataFrame
) -> StreamJob:
    """Build a job that upserts the aggregate rows updated by each micro-batch."""
    warehouse.create(table)

    def process_batch(updates_df: DataFrame, _: RunContext) -> None:
        warehouse.replace(table, upsert(warehouse.read(table), updates_df, table.key))

    conformed_df = table.conform(aggregated_df)
    return StreamJob(
        table.name,
        warehouse,
        conformed_df,
        process_batch,
        "update",
        ROCKSDB_STATE_SETTINGS,
    )
