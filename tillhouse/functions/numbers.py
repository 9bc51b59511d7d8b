"""Exact arithmetic on monetary amounts and counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, lit, try_divide, try_mod

# Data type for sums of monetary amounts.
MONEY_TYPE = "decimal(22,2)"


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide amounts or counts, rounding half away from zero. Return null for a zero divisor.

    Spark's decimal division already rounds, and double rounding can push up a value just below a
    half. The quotient is therefore truncated exactly to `scale + 1` decimal places before rounding.
    """
    scaled = (numerator.cast("decimal(26,2)") * 10 ** (scale + 1)).cast("decimal(32,2)")
    divisor = denominator.cast(MONEY_TYPE)
    truncated = try_divide(scaled - try_mod(scaled, divisor), divisor).cast(
        "decimal(30,0)"
    )
    return F.round(truncated * lit(Decimal(1).scaleb(-scale - 1)), scale)


def sum_or_zero(values: Column | str, kind: str = MONEY_TYPE) -> Column:
    """Return the aggregate sum as type `kind`, or 0 if there are no non-null values."""
    return coalesce(F.sum(values), lit(0)).cast(kind)


def array_sum(values: Column, kind: str) -> Column:
    """Sum an array as type `kind`, ignoring nulls. Return null if there are no non-null values."""
    return aggregate(
        values,
        lit(None).cast(kind),
        lambda acc, x: coalesce(acc + x, acc, x).cast(kind),
    )
