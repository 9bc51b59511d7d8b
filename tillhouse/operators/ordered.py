"""Order-dependent operators that avoid sorting a whole table or a hot key in a single task.

They share a two-phase approach: split the ordered rows into chunks and process each chunk, then
use one summary row per chunk to carry results across chunk boundaries in a much smaller step.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from tillhouse.operators.rows import join_aggregate, union_by_name
from tillhouse.sources.scratch import saved


def with_rank_and_running_total(
    df: DataFrame, order_by: Sequence[Column], value_col: str
) -> DataFrame:
    """Add a 1-based `rank` and the `running_total` and `grand_total` of `value_col` to every row.

    `order_by` must have no ties. The chunks are Spark's range partitions, materialized so that
    both phases see the same boundaries.
    """
    chunked = saved(
        df.repartitionByRange(*order_by).withColumn("chunk", spark_partition_id())
    )
    preceding_chunks = Window.orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_chunks = preceding_chunks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        chunked.groupBy("chunk")
        .agg(count("*").alias("size"), F.sum(value_col).alias("subtotal"))
        .select(
            "chunk",
            coalesce(F.sum("size").over(preceding_chunks), lit(0)).alias("rank"),
            coalesce(F.sum("subtotal").over(preceding_chunks), lit(0)).alias(
                "running_total"
            ),
            F.sum("subtotal").over(all_chunks).alias("grand_total"),
        )
    )
    chunk_window = (
        Window.partitionBy("chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_cols = {
        "rank": col("rank") + row_number().over(chunk_window),
        "running_total": col("running_total") + F.sum(value_col).over(chunk_window),
    }
    return chunked.join(offsets, "chunk").withColumns(cumulative_cols).drop("chunk")


def exact_median(
    df: DataFrame, key: str, value_col: str, bucket_width: int
) -> DataFrame:
    """Return the value count (`size`) and exact `median` for each key.

    `value_col` is a non-null decimal or integer column. Values are first aggregated into a
    histogram and bucketed by `bucket_width`, so a window partition holds at most the distinct
    values of one bucket, or the buckets of one key, regardless of the key's row count.
    """
    histogram = saved(
        df.groupBy(key, value_col)
        .count()
        .withColumn("bucket", floor(col(value_col) / bucket_width))
    )
    key_window = Window.partitionBy(key)
    buckets = (
        histogram.groupBy(key, "bucket")
        .agg(F.sum("count").alias("held"))
        .select(
            key,
            "bucket",
            (F.sum("held").over(key_window.orderBy("bucket")) - col("held")).alias(
                "below"
            ),
            F.sum("held").over(key_window).alias("size"),
        )
    )
    bucket_window = Window.partitionBy(key, "bucket").orderBy(value_col)
    cumulative_count = col("up_to")
    size = col("size")
    is_middle_value = (2 * cumulative_count >= size) & (
        2 * (cumulative_count - col("count")) <= size
    )
    return (
        histogram.join(buckets, [key, "bucket"])
        .withColumn("up_to", col("below") + F.sum("count").over(bucket_window))
        .filter(is_middle_value)
        .groupBy(key, "size")
        .agg(((F.min(value_col) + F.max(value_col)) / 2).alias("median"))
    )


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], chunk_expr: Column, value_col: str
) -> DataFrame:
    """Add `previous`, the lag of the non-null `value_col` per key; null for a key's first row.

    `chunk_expr` must be non-decreasing in `order_by`, e.g. a timestamp truncated to the minute.
    """
    chunked = df.withColumn("chunk", chunk_expr)
    key_window = Window.partitionBy(key).orderBy("chunk")
    boundary_values = (
        chunked.groupBy(key, "chunk")
        .agg(max_by(value_col, struct(*order_by)).alias("closing"))
        .select(key, "chunk", lag("closing").over(key_window).alias("previous"))
    )
    chunk_window = Window.partitionBy(key, "chunk").orderBy(*order_by)
    return (
        chunked.join(boundary_values, [key, "chunk"])
        .withColumn("previous", coalesce(lag(value_col).over(chunk_window), "previous"))
        .drop("chunk")
    )


def as_of_join(
    facts: DataFrame, versions: DataFrame, key: str, period_col: str
) -> DataFrame:
    """Add `in_force`, the key's latest row in `versions` at or before the fact's period.

    `period_col` is coarse-grained, such as a run or a day, and `versions` has one row per key and
    period. Only the facts' distinct keys and periods are sorted; the facts go through an equi-join.
    """
    fact_keys = facts.select(key, period_col).distinct().withColumn("asked", lit(True))
    version_structs = versions.select(
        key, period_col, struct(*versions.columns).alias("in_force")
    )
    key_window = Window.partitionBy(key).orderBy(period_col)
    effective_versions = (
        union_by_name([fact_keys, version_structs])
        .withColumn(
            "in_force", max_by("in_force", col("in_force")[period_col]).over(key_window)
        )
        .filter("asked")
        .drop("asked")
    )
    return join_aggregate(facts, effective_versions, [key, period_col], "left")
