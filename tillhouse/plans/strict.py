"""Strict loading: any invalid value, missing value or duplicate key rejects the whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, inline, lit, size

from tillhouse.operators.constraints import ConstraintError, ConstraintReport
from tillhouse.plans.silver import upsert_silver
from tillhouse.run import RunContext
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import SILVER_CART_ITEMS, Table

# The fields that a line inherits from its cart.
INHERITED_FIELDS = ["id", "userId"]


def raw_batch(typed: DataFrame, table: Table) -> DataFrame:
    """Build a batch from typed bronze without quarantining, deduplicating or merging lines.

    `bad_value` flags rows in which a field used by the table could not be parsed.
    """
    bad_value = size("unreadable") > 0
    if table == SILVER_CART_ITEMS:
        bad_cart = arrays_overlap("unreadable", lit(INHERITED_FIELDS)).alias("bad_cart")
        typed = typed.select("cart_id", "user_id", bad_cart, inline("lines"))
        bad_value |= col("bad_cart")
    columns = [name for name in table.columns if name in typed.columns]
    return typed.select(*columns, bad_value.alias("bad_value"))


def upsert_if_valid(
    warehouse: Warehouse, table: Table, batch: DataFrame, run: RunContext
) -> ConstraintReport:
    """Upsert the batch only if it satisfies all constraints, and return a report either way."""
    bad_value = col("bad_value") if "bad_value" in batch.columns else None
    try:
        row_count = upsert_silver(warehouse, table, batch, run, bad_value=bad_value)
    except ConstraintError as error:
        return error.inspection
    return ConstraintReport(
        row_count, bad_values=0, missing_required=0, repeated_keys=0
    )
