"""Operators for tables whose rows are valid over a span: the half-open step range [`since`, `until`).

An unchanged row is stored and processed once, regardless of how many steps it covers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    zeroifnull,
)

SPAN_COLUMNS = ("since", "until")


def with_span_end(df: DataFrame, key: Sequence[str], end: int) -> DataFrame:
    """Add `until`: the key's next `since`, or `end`. Rows must be unique by key and `since`."""
    key_window = Window.partitionBy(*key).orderBy("since")
    return df.withColumn("until", lead("since", default=end).over(key_window))


def versions(df: DataFrame, key: Sequence[str], end: int) -> DataFrame:
    """Drop consecutive duplicates within each key, then add `until` using `with_span_end`."""
    values = struct(*df.drop("since").columns)
    is_unchanged = (
        lag(values).over(Window.partitionBy(*key).orderBy("since")).eqNullSafe(values)
    )
    changes_df = (
        df.withColumn("repeats", is_unchanged).filter("NOT repeats").drop("repeats")
    )
    return with_span_end(changes_df, key, end)


def sum_over_spans(
    df: DataFrame, key: Sequence[str], measures: Mapping[str, Column], end: int
) -> DataFrame:
    """Sum each measure per key over the rows valid at each step, as spans. Nulls count as zero."""
    step_by_sign = create_map(lit(1), "since", lit(-1), "until")
    events_df = df.select("*", explode(step_by_sign).alias("sign", "step")).filter(
        col("step") < end
    )
    signed_sums = [
        F.sum(col("sign") * zeroifnull(expr)).alias(name)
        for name, expr in measures.items()
    ]
    running_window = Window.partitionBy(*key).orderBy("since")
    deltas_df = events_df.groupBy(*key, col("step").alias("since")).agg(*signed_sums)
    return with_span_end(
        deltas_df.withColumns({n: F.sum(n).over(running_window) for n in measures}),
        key,
        end,
    )


def join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join on `key` and overlapping spans. Each output span is the intersection of the two."""
    joined_df = left.join(
        right.withColumnsRenamed({"since": "start", "until": "stop"}), key
    )
    overlap = {"since": greatest("since", "start"), "until": least("until", "stop")}
    return joined_df.withColumns(overlap).drop("start", "stop").filter("since < until")


def at(df: DataFrame, step: int) -> DataFrame:
    """Return the rows valid at `step`, without the span columns."""
    return df.filter((col("since") <= step) & (col("until") > step)).drop(*SPAN_COLUMNS)


def explode_steps(df: DataFrame) -> DataFrame:
    """Explode each span into one row per `step`."""
    return df.withColumn("step", explode(sequence("since", col("until") - 1))).drop(
        *SPAN_COLUMNS
    )
