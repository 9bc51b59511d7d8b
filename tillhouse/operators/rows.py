"""Helpers for deduplication, unions, joins, surrogate keys and repartitioning."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by` with nulls first.

    Uses an aggregation rather than a window, so each task shuffles only one row per key.
    """
    return _deduplicate_by_key(df, key_cols, order_by, max_by)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`."""
    return _deduplicate_by_key(df, key_cols, order_by, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    deduplicated = df.groupBy(*key_cols).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*key_cols, "picked.*")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_old_and_new(
    old: DataFrame, new: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Full outer join on `key_cols`, returning each side as a nullable struct, `old` or `new`."""
    left = old.select(*key_cols, struct(*old.columns).alias("old"))
    right = new.select(*key_cols, struct(*new.columns).alias("new"))
    return left.join(right, list(key_cols), "full")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, key_cols: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping key, allowing a hot key to be split across tasks.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain join would reuse the aggregate's partitioning and send all rows of the hot key
    to one task. Passing `agg_df` through a generator hides that partitioning from the planner.
    """
    reshuffled = agg_df.select(inline(array(struct(*agg_df.columns))))
    return df.join(reshuffled, list(key_cols), how)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id, or 0 if there is no positive id."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0)


def assign_surrogate_ids(df: DataFrame, id_col: str, max_id: int) -> DataFrame:
    """Fill nulls in `id_col` with new ids greater than `max_id`.

    Ids are generated per partition, so they have gaps. They are stable only once written.
    """
    existing_id = [col(id_col)] if id_col in df.columns else []
    return df.withColumn(
        id_col, coalesce(*existing_id, monotonically_increasing_id() + max_id + 1)
    )


def repartition_small_input(df: DataFrame, num_files: int | None = None) -> DataFrame:
    """Repartition an input with few files across all cores, ahead of expensive per-row work.

    Inputs with many files already have enough parallelism and are not shuffled. A stream is
    repartitioned only if the caller passes `num_files`, the number of files per micro-batch.
    """
    if num_files is None:
        num_files = 0 if df.isStreaming else len(df.inputFiles())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(parallelism) if 0 < 2 * num_files < parallelism else df
