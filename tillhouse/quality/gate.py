"""The quality gate: decide from each table's violations whether the pipeline can continue."""

from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, collect_set, count, count_if, lit, when

from tillhouse.functions.numbers import rounded_ratio, sum_or_zero
from tillhouse.functions.text import join_distinct_sorted
from tillhouse.operators.rows import union_by_name
from tillhouse.quality.rules import BLOCKING, REJECT, WARNING

# Up to this rate, rejects are isolated incidents. Above it, the source has probably changed.
MAX_REJECT_RATE = Decimal("0.05")

PASSED = "passed"
BLOCKED = "blocked"
OVER_THRESHOLD = "over_threshold"


class QualityGateError(RuntimeError):
    """Raised when at least one table fails its quality gate."""


def verdicts(
    violations: DataFrame,
    tables: Mapping[str, DataFrame],
    max_reject_rate: Decimal = MAX_REJECT_RATE,
) -> DataFrame:
    """Return one row per table with its row count, violation counts by severity and `verdict`.

    Any blocking violation gives `blocked`; otherwise a reject rate strictly above the threshold
    gives `over_threshold`. Violations are counted, not rows, so the rate can exceed 1. Warnings and
    unknown severities do not affect the verdict.
    """
    row_counts = [
        df.agg(lit(name).alias("target_table"), count("*").alias("total_rows"))
        for name, df in tables.items()
    ]
    return compute_verdicts_by_key(
        ["target_table"], violations, union_by_name(row_counts), max_reject_rate
    )


def compute_verdicts_by_key(
    key: Sequence[str],
    violations: DataFrame,
    row_counts: DataFrame,
    max_reject_rate: Decimal,
) -> DataFrame:
    """Compute `verdicts` per `key`. `row_counts` must have the `key` columns and `total_rows`."""
    rule_violations = violations.select(*key, "rule_name", "severity")

    def has_severity(severity: str) -> Column:
        return col("severity") == severity

    reject_count = col("rejets")
    total_rows = col("total_rows")
    reject_rate = coalesce(rounded_ratio(reject_count, total_rows, 4), lit(0)).cast(
        "decimal(10,4)"
    )
    verdict = (
        when(col("blocking") > 0, BLOCKED)
        .when(reject_count > total_rows * max_reject_rate, OVER_THRESHOLD)
        .otherwise(PASSED)
    )
    blocking_rules = collect_set(when(has_severity(BLOCKING), col("rule_name")))
    return (
        union_by_name([rule_violations, row_counts])
        .groupBy(*key)
        .agg(
            sum_or_zero(total_rows, "bigint").alias("total_rows"),
            count_if(has_severity(BLOCKING)).alias("blocking"),
            join_distinct_sorted(blocking_rules, ", ").alias("blocking_rules"),
            count_if(has_severity(REJECT)).alias("rejets"),
            count_if(has_severity(WARNING)).alias("avertissements"),
        )
        .withColumns({"taux_rejet": reject_rate, "verdict": verdict})
    )


def all_passed(verdict_rows: Iterable[Row]) -> bool:
    """Return whether every verdict is `passed`."""
    return all(row.verdict == PASSED for row in verdict_rows)


def require_passed(verdict_rows: Iterable[Row]) -> None:
    """Raise `QualityGateError` with the blocking rules or reject rate if any table failed."""
    failures = [_format_failure(row) for row in verdict_rows if row.verdict != PASSED]
    if failures:
        raise QualityGateError("; ".join(sorted(failures)))


def _format_failure(row: Row) -> str:
    if row.verdict == BLOCKED:
        cause = f"{row.blocking} blocking violations of {row.blocking_rules}"
    else:
        counts = f"{row.rejets} rejects in {row.total_rows} rows"
        cause = f"reject rate {row.taux_rejet:.2%} is above the limit ({counts})"
    return f"{row.target_table}: {cause}"
