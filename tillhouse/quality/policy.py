"""Quality policy: the rules that a run applies and the threshold for its gate."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.operators.rows import union_by_name
from tillhouse.quality import gate, sql_rules
from tillhouse.quality.rulebook import RULES
from tillhouse.quality.rules import Rule, check_rules
from tillhouse.run import RunContext
from tillhouse.tables import QUALITY_VERDICTS, SilverTables


@dataclass(frozen=True)
class QualityPolicy:
    """Built-in or custom `rules`, an optional folder of SQL rules, and the maximum reject rate."""

    rules: Sequence[Rule] = RULES
    sql_rules_folder: str | None = None
    max_reject_rate: Decimal = gate.MAX_REJECT_RATE

    def violations(self, silver: SilverTables, run: RunContext) -> DataFrame:
        """Evaluate all rules and return their violations with run metadata for the audit trail."""
        violation_dfs = [check_rules(self.rules, silver, run)] if self.rules else []
        if self.sql_rules_folder:
            violation_dfs.append(
                sql_rules.check_sql_rules(self.sql_rules_folder, silver)
            )
        return _with_run_metadata(union_by_name(violation_dfs), run)

    def verdicts(
        self,
        violations: DataFrame,
        silver: SilverTables,
        run: RunContext,
        upserted: Mapping[str, int],
    ) -> DataFrame:
        """Build the run's three `quality_verdicts` rows. `upserted` maps table name to row count."""
        upsert_counts = [
            when(col("target_table") == name, n) for name, n in upserted.items()
        ]
        verdicts_df = gate.verdicts(violations, silver.by_name(), self.max_reject_rate)
        verdicts_df = verdicts_df.withColumn(
            "upserted_rows", coalesce(*upsert_counts, lit(0))
        )
        return QUALITY_VERDICTS.conform(_with_run_metadata(verdicts_df, run))


DEFAULT_POLICY = QualityPolicy()


def _with_run_metadata(df: DataFrame, run: RunContext) -> DataFrame:
    return df.withColumns({"run_id": lit(run.run_id), "checked_at": run.now})
