"""Define data quality rules and evaluate them into a DataFrame of violations."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.messages import to_sql_literal, build_message_sql
from tillhouse.operators.rows import union_by_name
from tillhouse.run import RunContext
from tillhouse.session import run_concurrently
from tillhouse.tables import SilverTables, Table

BLOCKING = "blocking"
REJECT = "reject"
WARNING = "warning"

VIOLATION_COLUMNS = ("rule_name", "severity", "entity_key", "details")


@dataclass(frozen=True)
class RuleSubject:
    """The dataset that a rule is evaluated against: a table, or a join or aggregate of it.

    Violations are attributed to `table` and identified by the `key` columns concatenated with
    `/`. A subject with an empty key is used for table-level checks.
    """

    table: Table
    key: tuple[str, ...]
    rows: Callable[[SilverTables], DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate that matches a subject's invalid rows. A null result is not a violation.

    The predicate may reference `run_at`, the run timestamp. `details` is a message template in
    which `{column}` is replaced with that column's value.
    """

    name: str
    severity: str
    subject: RuleSubject
    broken_when: str
    details: str


def check_rules(
    rules: Iterable[Rule], silver: SilverTables, run: RunContext
) -> DataFrame:
    """Return one row per violation, with its `target_table`. Rules on a subject share one scan."""

    def check_subject(subject: RuleSubject, subject_rules: Sequence[Rule]) -> DataFrame:
        return find_violations(
            subject.rows(silver).withColumn("run_at", run.now), subject_rules
        )

    tasks = [
        partial(check_subject, subject, group)
        for subject, group in group_by_subject(rules).items()
    ]
    return union_by_name(run_concurrently(SparkSession.active(), *tasks))


def find_violations(
    df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply one subject's rules to any DataFrame with its columns, retaining the `keep` columns."""
    (subject,) = group_by_subject(rules)
    column_types = dict(df.dtypes)
    key_parts = ", ".join(f"string(`{name}`)" for name in subject.key)
    key_sql = f"concat_ws('/', {key_parts})" if subject.key else "string(NULL)"

    def build_violation_sql(rule: Rule) -> str:
        return f"""CASE WHEN {rule.broken_when} THEN struct(
            {to_sql_literal(rule.name)} AS rule_name,
            {to_sql_literal(rule.severity)} AS severity,
            {key_sql} AS entity_key,
            {build_message_sql(rule.details, column_types)} AS details
        ) END"""

    violations_sql = f"inline(array({', '.join(map(build_violation_sql, rules))}))"
    target_sql = f"{to_sql_literal(subject.table.name)} AS target_table"
    invalid_df = df.filter(violates_any_rule(rules))
    return invalid_df.selectExpr(*keep, violations_sql, target_sql).filter(
        "rule_name IS NOT NULL"
    )


def group_by_subject(rules: Iterable[Rule]) -> dict[RuleSubject, list[Rule]]:
    """Group rules by the subject they are evaluated against."""
    groups: dict[RuleSubject, list[Rule]] = {}
    for rule in rules:
        groups.setdefault(rule.subject, []).append(rule)
    return groups


def violates_any_rule(rules: Iterable[Rule]) -> Column:
    """Return a predicate that is true for rows violating any rule, and false or null otherwise."""
    return expr(" OR ".join(f"({rule.broken_when})" for rule in rules))
