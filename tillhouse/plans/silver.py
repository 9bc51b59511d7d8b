"""The silver job: parse bronze, upsert into silver and evaluate each table's quality gate."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.feed import bronze
from tillhouse.feed.records import HEADER_COLUMNS, PRODUCT_COLUMNS, explode_merged_items
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.quality import audit
from tillhouse.quality.policy import DEFAULT_POLICY, QualityPolicy
from tillhouse.quality.subjects import with_shared_line_scan
from tillhouse.run import RunContext
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.scratch import ScratchFolder, saved, scratch_owner
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    AUDIT_TABLES,
    BRONZE_BY_ENTITY,
    MUTABLE_PRODUCT_COLUMNS,
    ENTITIES,
    QUALITY_VERDICTS,
    SILVER_BY_ENTITY,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    SILVER_TABLES,
    UNLOADABLE_RECORDS,
    SilverTables,
    Table,
)

# The typed record columns that each table needs, with the id column first.
RECORD_COLUMNS = {
    SILVER_PRODUCTS: PRODUCT_COLUMNS,
    SILVER_CARTS: HEADER_COLUMNS,
    SILVER_CART_ITEMS: ("cart_id", "user_id", "items"),
}


def refresh_silver(
    warehouse: Warehouse, run: RunContext, policy: QualityPolicy = DEFAULT_POLICY
) -> list[Row]:
    """Load all of bronze into silver, run the quality checks and return the three tables' verdicts.

    A failed gate does not roll back silver or the audit rows. Pass the result to
    `gate.require_passed` to raise on failure.
    """
    warehouse.create(*SILVER_TABLES, *AUDIT_TABLES)
    return check_silver(warehouse, run, policy, upserted=load_all(warehouse, run))


def load_all(
    warehouse: Warehouse, run: RunContext, afresh: bool = False
) -> dict[str, int]:
    """Run `load` for products and carts concurrently."""
    tasks = [
        partial(load, warehouse, entity, run, afresh=afresh) for entity in ENTITIES
    ]
    return dict(ChainMap(*run_concurrently(warehouse.spark, *tasks)))


def load(
    warehouse: Warehouse,
    entity: str,
    run: RunContext,
    *,
    tables: Sequence[Table] | None = None,
    bronze_rows: DataFrame | None = None,
    afresh: bool = False,
) -> dict[str, int]:
    """Upsert an entity's loadable bronze records and return the upserted row counts by table name.

    Each record is parsed once for all of the entity's `tables`. Unloadable records are quarantined
    in `unloadable_records`. Nothing is deleted, not even a line removed from its cart, unless
    `afresh` is set, which overwrites the tables. `bronze_rows` limits the load to those rows.
    """
    source, tables = BRONZE_BY_ENTITY[entity], tables or SILVER_BY_ENTITY[entity]
    typed = bronze.parse_bronze(
        warehouse.read(source) if bronze_rows is None else bronze_rows, entity
    )
    with ScratchFolder(warehouse.spark) as scratch:
        records = scratch.save(prune_typed_bronze(typed))

        def load_table(latest: DataFrame, table: Table) -> tuple[str, int]:
            batch = (
                explode_merged_items(latest, "user_id")
                if table == SILVER_CART_ITEMS
                else latest
            )
            return table.name, upsert_silver(
                warehouse, table, batch, run, afresh=afresh
            )

        with cached(_get_latest_records(records, tables)) as latest:
            _, *counts = run_concurrently(
                warehouse.spark,
                partial(
                    set_aside, warehouse, source, records, whole=bronze_rows is None
                ),
                *(partial(load_table, latest, table) for table in tables),
            )
    return dict(counts)


def prune_typed_bronze(typed: DataFrame) -> DataFrame:
    """Drop the columns a load no longer needs, keeping raw `content` only for rejected records."""
    content = when(isnotnull("reason"), col("content"))
    return typed.drop("record", "lines", "unreadable").withColumn("content", content)


def silver_batch(typed: DataFrame, table: Table) -> DataFrame:
    """Build a silver table's batch from typed bronze records, with one row per key."""
    latest = _get_latest_records(typed, [table])
    return (
        explode_merged_items(latest, "user_id")
        if table == SILVER_CART_ITEMS
        else latest
    )


def upsert_silver(
    warehouse: Warehouse,
    table: Table,
    batch: DataFrame,
    run: RunContext,
    *,
    bad_value: Column | None = None,
    afresh: bool = False,
) -> int:
    """Add `transformed_at` and upsert the whole batch, or raise `ConstraintError` without writing.

    Existing products update only their mutable columns; carts and lines update all columns. The
    batch is read several times, so it should be cached or materialized.
    """
    update_columns = (
        (*MUTABLE_PRODUCT_COLUMNS, "transformed_at")
        if table == SILVER_PRODUCTS
        else None
    )
    report = enforce_constraints(batch, table, bad_value)
    conformed = table.conform(batch.withColumn("transformed_at", run.now))
    if afresh:
        warehouse.replace(table, conformed)
    else:
        warehouse.upsert(table, conformed, update_columns)
    return report.batch_rows


def set_aside(
    warehouse: Warehouse, source: Table, typed: DataFrame, whole: bool = True
) -> None:
    """Update the quarantine table. Set `whole=False` if `typed` is only a subset of bronze."""
    quarantined = typed.filter(isnotnull("reason")).withColumn(
        "source_table", lit(source.name)
    )
    quarantined = UNLOADABLE_RECORDS.conform(quarantined)
    if not whole:
        existing = warehouse.read(UNLOADABLE_RECORDS, [source.name])
        quarantined = quarantined.unionByName(
            existing.join(typed, "record_key", "left_anti")
        )
    warehouse.replace(UNLOADABLE_RECORDS, quarantined, parts=[source.name])


def check_silver(
    warehouse: Warehouse,
    run: RunContext,
    policy: QualityPolicy = DEFAULT_POLICY,
    upserted: Mapping[str, int] | None = None,
) -> list[Row]:
    """Apply the rules to the stored tables, write the audit trail and return the verdicts."""
    silver = SilverTables(warehouse.read)
    with scratch_owner():
        rules = with_shared_line_scan(policy.rules, silver)
        violations = saved(replace(policy, rules=rules).violations(silver, run))
        _, verdicts = run_concurrently(
            warehouse.spark,
            lambda: audit.record(warehouse, violations, [run.run_id]),
            lambda: saved(policy.verdicts(violations, silver, run, upserted or {})),
        )
        warehouse.replace(QUALITY_VERDICTS, verdicts, [run.run_id])
    return warehouse.read(QUALITY_VERDICTS, [run.run_id]).collect()


def _get_latest_records(typed: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the latest record for each id, with only the columns that `tables` need."""
    columns = dict.fromkeys(name for table in tables for name in RECORD_COLUMNS[table])
    return bronze.get_current_records(typed, *columns)
