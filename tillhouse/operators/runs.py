"""Helpers for ordering and filtering runs.

Each task deduplicates its run ids before they are collected. The number of runs grows with the
number of days the shop has been open, not with data volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    inline,
    sort_array,
    struct,
    transform,
)


def build_run_calendar(df: DataFrame) -> DataFrame:
    """Return each distinct `run_id` in lexical order, with a 0-based `run_no` and `next_run_id`."""
    entries = transform(
        "run_ids",
        lambda run_id, index: struct(
            run_id.alias("run_id"),
            index.alias("run_no"),
            get("run_ids", index + 1).alias("next_run_id"),
        ),
    )
    return _collect_run_ids(df).select(inline(entries))


def cross_join_runs(series: DataFrame, df: DataFrame) -> DataFrame:
    """Cross join `series` with each distinct `run_id` in `df`, so runs with no activity appear."""
    with_run_ids = series.withColumn("run_ids", _collect_run_ids(df).scalar())
    return with_run_ids.select(explode("run_ids").alias("run_id"), *series.columns)


def filter_runs_after(df: DataFrame, run_id: str | None) -> DataFrame:
    """Return the rows from runs after `run_id`, or all rows if `run_id` is None."""
    return df if run_id is None else df.filter(col("run_id") > run_id)


def _collect_run_ids(df: DataFrame) -> DataFrame:
    return df.agg(sort_array(collect_set("run_id")).alias("run_ids"))
