"""Helpers for reusing an expensive expression while evaluating it only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column.

    The struct is expanded with a generator. With a plain projection, Spark would inline it into
    every downstream filter on these columns and parse the same JSON once per filter.
    """
    return df.select("*", inline(array(struct)))
