"""User-defined rules loaded from SQL files, so that adding a rule requires no Python.

Each rule is stored at `<folder>/<silver table>/<name>.sql`. It is a single Spark SQL query over
the silver tables that returns one row per violation, with four columns resolved by position: rule
name, severity, entity key and details. An empty result means that the rule passes.
"""

import re
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.operators.rows import union_by_name
from tillhouse.quality.rules import BLOCKING, REJECT, VIOLATION_COLUMNS, WARNING
from tillhouse.sources.files import Files
from tillhouse.tables import SILVER_TABLES, SilverTables

# Shop-specific rules bundled with the package.
SHOP_RULES_DIR = f"file:{Path(__file__).resolve().parent / 'shop_rules'}"

TRAILING_SEMICOLON = re.compile(r";(?:\s|--.*+)*\Z")

ACTION_BY_SEVERITY = {BLOCKING: "stop", REJECT: "quarantine", WARNING: "warn"}


class RuleError(ValueError):
    """Raised when SQL rules are missing, misplaced or return the wrong number of columns."""


@dataclass(frozen=True)
class SqlRule:
    """A rule's SQL query, its file path, and the table that its violations are attributed to."""

    path: str
    target_table: str
    query: str

    def violations(self, silver: SilverTables) -> DataFrame:
        """Run the rule as a subquery, which keeps it read-only and leaves no temp view behind."""
        tables = silver.by_name()
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        query = (
            TRAILING_SEMICOLON.sub("", self.query).replace("{", "{{").replace("}", "}}")
        )
        spark = silver.products.sparkSession
        result_df = spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **tables)
        if len(result_df.columns) != len(VIOLATION_COLUMNS):
            expected = ", ".join(VIOLATION_COLUMNS)
            raise RuleError(
                f"{self.path} gives {len(result_df.columns)} columns, not {expected}"
            )
        string_cols = [col(name).cast("string") for name in VIOLATION_COLUMNS]
        target_col = lit(self.target_table).alias("target_table")
        return result_df.toDF(*VIOLATION_COLUMNS).select(*string_cols, target_col)


def read_rules(spark: SparkSession, folder: str) -> list[SqlRule]:
    """Read the SQL rules from a folder on any file system that Spark can access.

    A misplaced file or an empty folder raises an error, since it would otherwise look like a pass.
    """
    fs = Files(spark, folder)
    valid_targets = {table.name for table in SILVER_TABLES}
    rules = []
    for target in fs.names(folder):
        file_names = [
            name for name in fs.names(f"{folder}/{target}") if name.endswith(".sql")
        ]
        if file_names and target not in valid_targets:
            raise RuleError(
                f"{folder}/{target} is not a folder named after a silver table"
            )
        for name in file_names:
            path = f"{folder}/{target}/{name}"
            rules.append(SqlRule(path, target, fs.read_text(path)))
    if not rules:
        raise RuleError(f"no rules found under {folder}")
    return rules


def check_sql_rules(folder: str, silver: SilverTables) -> DataFrame:
    """Return the violations of all rules in a folder, reloading the files on each call."""
    rules = read_rules(silver.products.sparkSession, folder)
    return union_by_name(rule.violations(silver) for rule in rules)


def severity_to_action(severity: Column) -> Column:
    """Map a severity to its pipeline action: `stop`, `quarantine`, `warn`, or `none` if unknown."""
    cases = [
        when(severity == name, action) for name, action in ACTION_BY_SEVERITY.items()
    ]
    return coalesce(*cases, lit("none"))
