"""String expression helpers. *Blank* always means empty or only spaces; a tab is not blank."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    sort_array,
    trim,
    when,
)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only spaces, or null for null input."""
    return trim(text) == ""


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return when(~is_blank(text), trim(text))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    candidates = [when(condition, name) for name, condition in conditions.items()]
    return F.filter(array(*candidates), lambda name: name.isNotNull())


def join_distinct_sorted(names: Column, separator: str = ",") -> Column:
    """Deduplicate and sort an array of names, then join them into one string."""
    return array_join(sort_array(array_distinct(names)), separator)


def list_changed_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the sorted, comma-separated fields that differ between two structs (null-safe)."""
    names = [when(~old[name].eqNullSafe(new[name]), name) for name in sorted(fields)]
    return concat_ws(",", *names)
