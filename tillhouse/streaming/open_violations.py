"""Incremental quality gate for streams, which validates only the data a batch can affect.

Open violations are partitioned by cart id block. Each batch revalidates the blocks containing its
carts and, if it includes products, the blocks that reference unknown products. Only new violations
are written to the audit log, while the verdicts count all open violations.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, substring_index

from tillhouse.operators.rows import union_by_name
from tillhouse.quality import audit, subjects
from tillhouse.quality.policy import QualityPolicy
from tillhouse.quality.rules import VIOLATION_COLUMNS
from tillhouse.run import RunContext
from tillhouse.sources.scratch import saved
from tillhouse.sources.warehouse import (
    Warehouse,
    partition_name_expr,
    collect_partition_names,
)
from tillhouse.tables import (
    QUALITY_VERDICTS,
    SILVER_CART_ITEMS,
    SILVER_CARTS,
    SILVER_PRODUCTS,
    SilverTables,
    Table,
)

OPEN_VIOLATION_KEY = ("target_table", *VIOLATION_COLUMNS)
OPEN_VIOLATIONS = Table(
    "open_violations",
    dict.fromkeys(("scope", *OPEN_VIOLATION_KEY), "string"),
    key=OPEN_VIOLATION_KEY,
    partition="scope",
)

# Subjects whose rows each belong to one cart and whose entity key starts with the cart id.
CART_SCOPED_SUBJECTS = (
    subjects.CART,
    subjects.CART_WITH_LINE_SUMS,
    subjects.LINE,
    subjects.LINE_WITH_HEADER,
    subjects.LINE_WITHOUT_PRODUCT,
)
# Scope of all other rules: product catalogue rules, table-level rules and SQL rules.
FULL_TABLE_SCOPE = "tables"


def check_changes(
    warehouse: Warehouse, changes: SilverTables, run: RunContext, policy: QualityPolicy
) -> list[Row]:
    """Update `open_violations` after `changes` have been loaded, and return the verdicts."""
    silver = SilverTables(warehouse.read)
    upsert_counts = {name: df.count() for name, df in changes.by_name().items()}
    blocks = _get_blocks_to_check(warehouse, changes, policy)
    cart_policy = QualityPolicy(
        [rule for rule in policy.rules if rule.subject in CART_SCOPED_SUBJECTS]
    )
    full_table_policy = replace(
        policy,
        rules=[
            rule for rule in policy.rules if rule.subject not in CART_SCOPED_SUBJECTS
        ],
    )

    violation_dfs = []
    if full_table_policy.rules or full_table_policy.sql_rules_folder:
        violation_dfs.append(
            full_table_policy.violations(silver, run).withColumn(
                "scope", lit(FULL_TABLE_SCOPE)
            )
        )
    if cart_policy.rules:
        cart_violations = cart_policy.violations(
            SilverTables(lambda table: _read(warehouse, table, blocks)), run
        )
        cart_id = substring_index("entity_key", "/", 1).cast("bigint")
        cart_violations = cart_violations.withColumn("cart_id", cart_id)
        violation_dfs.append(
            cart_violations.withColumn("scope", partition_name_expr(SILVER_CARTS))
        )
    open_violations = saved(OPEN_VIOLATIONS.conform(union_by_name(violation_dfs)))
    scopes = {FULL_TABLE_SCOPE, *blocks}

    # Skip if this run already committed: a replay would find nothing new and erase its audit log.
    if warehouse.notes(OPEN_VIOLATIONS).get("run_id") != run.run_id:
        new_violations = open_violations.exceptAll(
            warehouse.read(OPEN_VIOLATIONS, scopes)
        )
        audit_df = new_violations.withColumns(
            {"run_id": lit(run.run_id), "checked_at": run.now}
        )
        audit.record(warehouse, audit_df, [run.run_id])
        warehouse.replace(
            OPEN_VIOLATIONS, open_violations, scopes, notes={"run_id": run.run_id}
        )
    verdicts = policy.verdicts(
        warehouse.read(OPEN_VIOLATIONS), silver, run, upsert_counts
    )
    warehouse.replace(QUALITY_VERDICTS, verdicts, [run.run_id])
    return warehouse.read(QUALITY_VERDICTS, [run.run_id]).collect()


def _get_blocks_to_check(
    warehouse: Warehouse, changes: SilverTables, policy: QualityPolicy
) -> set[str]:
    if not warehouse.version(OPEN_VIOLATIONS):
        carts_and_items = union_by_name(
            map(warehouse.read, (SILVER_CARTS, SILVER_CART_ITEMS))
        )
        return collect_partition_names(carts_and_items, SILVER_CARTS)
    blocks = collect_partition_names(changes.carts, SILVER_CARTS)
    if changes.products.isEmpty():
        return blocks
    orphan_rule_names = [
        rule.name
        for rule in policy.rules
        if rule.subject == subjects.LINE_WITHOUT_PRODUCT
    ]
    orphan_violations = warehouse.read(OPEN_VIOLATIONS).filter(
        col("rule_name").isin(orphan_rule_names)
    )
    return blocks | collect_partition_names(orphan_violations, OPEN_VIOLATIONS)


def _read(warehouse: Warehouse, table: Table, blocks: Collection[str]) -> DataFrame:
    """Read the full product table, or a cart table filtered to the given default-size blocks."""
    if table == SILVER_PRODUCTS:
        return warehouse.read(table)
    if warehouse.layout(table) == table.partition:
        return warehouse.read(table, blocks)
    return warehouse.read(table).filter(partition_name_expr(table).isin(list(blocks)))
