"""Key uniqueness and NOT NULL constraints, which Parquet does not enforce."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from tillhouse.functions.numbers import sum_or_zero
from tillhouse.tables import Table


@dataclass(frozen=True)
class ConstraintReport:
    """Row and violation counts for a batch. A row counts only toward its first violation."""

    batch_rows: int
    bad_values: int
    missing_required: int
    repeated_keys: int

    @property
    def acceptable(self) -> bool:
        """Whether the batch has no violations and can be written."""
        return not (self.bad_values or self.missing_required or self.repeated_keys)


class ConstraintError(ValueError):
    """Raised when an entire batch is rejected because of constraint violations."""

    def __init__(self, table: Table, report: ConstraintReport) -> None:
        super().__init__(
            f"{table.name} refuses a batch of {report.batch_rows} rows: "
            f"{report.bad_values} with unreadable values, "
            f"{report.missing_required} with null in a required column, "
            f"{report.repeated_keys} repeated keys"
        )
        self.inspection = report


def check_constraints(
    batch: DataFrame, table: Table, has_bad_value: Column | None = None
) -> ConstraintReport:
    """Count constraint violations in one pass. `has_bad_value` flags rows that failed to cast."""
    has_required_null = expr(
        " OR ".join(f"`{name}` IS NULL" for name in table.required) or "false"
    )
    violation = when(
        lit(False) if has_bad_value is None else has_bad_value, "bad_values"
    )
    violation = violation.when(has_required_null, "missing_required")
    groups = batch.groupBy(violation.alias("fault"), *table.key).count()

    def count_violations(name: str) -> Column:
        return sum_or_zero(when(col("fault") == name, col("count")), "bigint")

    counts = groups.agg(
        sum_or_zero("count", "bigint"),
        count_violations("bad_values"),
        count_violations("missing_required"),
        count_if(col("fault").isNull() & (col("count") > 1)),
    )
    return ConstraintReport(*counts.first())


def enforce_constraints(
    batch: DataFrame, table: Table, has_bad_value: Column | None = None
) -> ConstraintReport:
    """Validate the batch and raise `ConstraintError` on any violation."""
    report = check_constraints(batch, table, has_bad_value)
    if not report.acceptable:
        raise ConstraintError(table, report)
    return report
