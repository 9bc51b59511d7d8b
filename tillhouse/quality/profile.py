"""Column profiling, used to design new data quality rules and thresholds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import DecimalType, IntegralType, StructField, TimestampType

from tillhouse.functions.numbers import MONEY_TYPE, sum_or_zero
from tillhouse.functions.text import is_blank
from tillhouse.operators.rows import union_by_name


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null, blank and distinct counts, skew and range for each column of each table.

    All statistics are exact. Each table is scanned once, and values are pre-aggregated before the
    shuffle, so a skewed value costs no more than any other.
    """
    columns = [(name, field) for name, df in tables.items() for field in df.schema]
    values_df = union_by_name(
        df.select(
            inline(
                array(
                    *(
                        _encode_value(i, f)
                        for i, (table, f) in enumerate(columns)
                        if table == name
                    )
                )
            )
        )
        for name, df in tables.items()
    )
    frequencies_df = values_df.groupBy("column_no", "number", "text").count()

    # Add a zero-count row per column so that empty tables are also profiled.
    placeholders_df = values_df.sparkSession.range(
        len(columns), numPartitions=1
    ).select(col("id").cast("int").alias("column_no"), lit(0).alias("count"))
    count = col("count")
    has_value = isnotnull("number") | isnotnull("text")
    stats_df = (
        union_by_name([frequencies_df, placeholders_df])
        .groupBy("column_no")
        .agg(
            F.sum(count).alias("row_count"),
            sum_or_zero(when(~has_value, count), "bigint").alias("null_count"),
            sum_or_zero(when(is_blank(col("text")), count), "bigint").alias(
                "blank_count"
            ),
            count_if(has_value).alias("distinct_values"),
            F.max(when(has_value, count).otherwise(0)).alias("top_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )

    def lookup_by_column_no(values: list[str | int | None]) -> Column:
        return lit(values)[col("column_no")]

    scale = lookup_by_column_no([_get_scale_factor(field) for _, field in columns])
    return stats_df.select(
        lookup_by_column_no([name for name, _ in columns]).alias("table_name"),
        lookup_by_column_no([field.name for _, field in columns]).alias("column_name"),
        "row_count",
        "null_count",
        "blank_count",
        "distinct_values",
        "top_count",
        *(
            (col(n).cast(MONEY_TYPE) / scale).cast(MONEY_TYPE).alias(n)
            for n in ("min_value", "max_value")
        ),
    )


def _get_scale_factor(field: StructField) -> int | None:
    """Return the multiplier that scales a column to integers (e.g. 100 for cents), or None."""
    if isinstance(field.dataType, DecimalType):
        return 10**field.dataType.scale
    return 1 if isinstance(field.dataType, IntegralType) else None


def _encode_value(column_no: int, field: StructField) -> Column:
    """Encode a value as an integer where possible, which is cheaper to group by than a string."""
    value = col(field.name)
    number = lit(None)
    text = lit(None)
    if scale := _get_scale_factor(field):
        number = value * scale
    elif isinstance(field.dataType, TimestampType):
        number = unix_micros(value)
    else:
        text = value
    return struct(
        lit(column_no).alias("column_no"),
        number.cast("bigint").alias("number"),
        text.cast("string").alias("text"),
    )
