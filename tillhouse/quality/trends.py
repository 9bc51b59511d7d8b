"""Audit log trend analysis: per-rule reports, violation streaks and spike detection.

Replayed runs can leave duplicates in the log, so every function here deduplicates violations
first. Each violation then has at most one row per run, which bounds the size of every window.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, isnull, lag

from tillhouse.operators.runs import build_run_calendar, cross_join_runs


def build_rule_report(log_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per logged run and active rule, including rules that passed.

    `new_violations` counts violations absent from the previous run, and `resolved` the reverse.
    """
    streaks_df = _flag_streak_starts(log_df, ["rule_name", "entity_key"])
    counts_df = streaks_df.groupBy("run_id", "rule_name").agg(
        count("*").alias("violations"), count_if("opens").alias("new_violations")
    )
    previous_count = lag("violations", default=0).over(
        Window.partitionBy("rule_name").orderBy("run_id")
    )
    return (
        cross_join_runs(rules_df, log_df)
        .join(counts_df, ["run_id", "rule_name"], "left")
        .fillna({"violations": 0, "new_violations": 0})
        .withColumn(
            "resolved", previous_count + col("new_violations") - col("violations")
        )
        .withColumn("passed", col("violations") == 0)
    )


def find_violation_streaks(log_df: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive runs that logged the same violation."""
    key_cols = ["target_table", "rule_name", "entity_key"]
    cumulative_window = Window.partitionBy(*key_cols).orderBy("run_no")
    return (
        _flag_streak_starts(log_df, key_cols)
        .withColumn("episode_no", count_if("opens").over(cumulative_window).cast("int"))
        .groupBy(*key_cols, "episode_no")
        .agg(
            F.min("run_id").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            count("*").cast("int").alias("runs"),
            bool_or(isnull("next_run_id")).alias("still_open"),
        )
    )


def detect_violation_spikes(
    log_df: DataFrame, baseline_runs: int = 7, factor: int = 2, min_violations: int = 10
) -> DataFrame:
    """Return the runs in which a rule's violation count exceeds `factor` times its baseline.

    `baseline` is the mean over up to `baseline_runs` preceding runs, including violation-free ones.
    """
    counts_df = (
        log_df.select("run_id", "rule_name", "entity_key")
        .distinct()
        .groupBy("run_id", "rule_name")
        .agg(count("*").alias("violations"))
    )
    baseline_window = (
        Window.partitionBy("rule_name")
        .orderBy("run_id")
        .rowsBetween(-baseline_runs, -1)
    )
    violations = col("violations")
    return (
        cross_join_runs(log_df.select("rule_name").distinct(), log_df)
        .join(counts_df, ["run_id", "rule_name"], "left")
        .fillna({"violations": 0})
        .withColumn("baseline", avg(violations).over(baseline_window))
        .filter(
            (violations >= min_violations) & (violations > factor * col("baseline"))
        )
    )


def _flag_streak_starts(log_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per violation and run, with `opens` true unless the previous run also had it."""
    last_seen_run_no = lag("run_no").over(
        Window.partitionBy(*key_cols).orderBy("run_no")
    )
    return (
        log_df.select(*key_cols, "run_id")
        .distinct()
        .join(build_run_calendar(log_df), "run_id")
        .withColumn("opens", ~last_seen_run_no.eqNullSafe(col("run_no") - 1))
    )
