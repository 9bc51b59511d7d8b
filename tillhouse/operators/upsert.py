"""Upsert a batch into existing rows by key."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, struct, when

from tillhouse.operators.rows import join_old_and_new, union_by_name


def upsert(
    target_df: DataFrame,
    batch_df: DataFrame,
    key: Sequence[str],
    refresh: Collection[str] | None = None,
    version: str | None = None,
    cluster_by: Column | None = None,
) -> DataFrame:
    """Return the target with the batch merged in. Keys must be unique and non-null on both sides.

    New keys are inserted with all batch values. Matched keys update the columns in `refresh` (by
    default, all batch columns), even if the new value is null. A target row is left unchanged if
    its key is not in the batch or its `version` column is greater than the batch row's.

    If `cluster_by` (an expression derived from the key) is given, each task gets one sorted range
    of its values. The same shuffle co-locates matching keys, so no row is shuffled twice.
    """
    update_columns = {*key, *(batch_df.columns if refresh is None else refresh)}
    if version is None and update_columns >= set(target_df.columns):
        if cluster_by is not None:
            return _upsert_by_range(
                target_df, batch_df.select(*target_df.columns), key, cluster_by
            )
        # Join on the batch keys only, so a small batch can be broadcast and the target is not shuffled.
        unmatched_df = target_df.join(batch_df.select(*key), list(key), "left_anti")
        return batch_df.select(*target_df.columns).unionByName(unmatched_df)

    merged_columns = []
    for name in target_df.columns:
        if name in key:
            merged_columns.append(col(name))
        elif name not in batch_df.columns:
            merged_columns.append(col("old")[name].alias(name))
        else:
            preferred, fallback = (
                ("new", "old") if name in update_columns else ("old", "new")
            )
            preferred_value = when(col(preferred).isNotNull(), col(preferred)[name])
            merged_columns.append(
                preferred_value.otherwise(col(fallback)[name]).alias(name)
            )
    if cluster_by is None:
        joined_df = join_old_and_new(target_df, batch_df, key)
    else:
        joined_df = _join_old_and_new_by_range(target_df, batch_df, key, cluster_by)
    if version is not None:
        is_stale = col("new")[version] < col("old")[version]
        joined_df = joined_df.withColumn(
            "new", when(is_stale, None).otherwise(col("new"))
        )
    return joined_df.select(*merged_columns)


def _union_and_range_partition(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], cluster_by: Column
) -> DataFrame:
    """Union both sides with an `_is_new` flag and range-partition by `_group` and key."""
    flagged_dfs = [
        old_df.withColumn("_is_new", lit(False)),
        new_df.withColumn("_is_new", lit(True)),
    ]
    return (
        union_by_name(flagged_dfs)
        .withColumn("_group", cluster_by)
        .repartitionByRange("_group", *key)
    )


def _upsert_by_range(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], cluster_by: Column
) -> DataFrame:
    """Return all new rows, plus the old rows whose key has no new row."""
    has_new = F.max("_is_new").over(Window.partitionBy("_group", *key))
    combined_df = _union_and_range_partition(
        old_df, new_df, key, cluster_by
    ).withColumn("_has_new", has_new)
    return combined_df.filter("_is_new OR NOT _has_new").select(*old_df.columns)


def _join_old_and_new_by_range(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], cluster_by: Column
) -> DataFrame:
    """Return the same rows as `join_old_and_new`, using range partitioning instead of a join."""
    is_new = col("_is_new")
    key_window = Window.partitionBy("_group", *key)
    new_row = first(when(is_new, struct(*new_df.columns)), ignorenulls=True)
    paired_df = _union_and_range_partition(old_df, new_df, key, cluster_by).select(
        *key,
        when(~is_new, struct(*old_df.columns)).alias("old"),
        new_row.over(key_window).alias("new"),
        F.min(is_new).over(key_window).alias("_only_new"),
    )
    return paired_df.filter("old IS NOT NULL OR _only_new").drop("_only_new")
