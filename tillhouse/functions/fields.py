"""Parse JSON fields into column types, more strictly than Spark's built-in casts.

Fields are parsed from their text, so `12` and `"12"` are equivalent. Spark would also accept `1.5`
and `true` as integers, and a bare year as a timestamp; here such values are parse errors.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    schema_of_variant,
    split,
    struct,
    try_variant_get,
    when,
)

from tillhouse.functions.binding import let
from tillhouse.functions.text import names_where

INTEGER_TYPES = ("int", "bigint")

# Accepted input formats. Leading and trailing spaces are ignored.
INTEGER_PATTERN = r"\A *([+-]?\d++) *\z"
DECIMAL_PATTERN = r"\A *([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?) *\z"
ISO_8601_PATTERN = (
    r"\A *(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d(?:[.,]\d+)?))?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *\z"
)


class Field(NamedTuple):
    """Mapping from a JSON field, identified by its dotted path, to a target column."""

    name: str
    column: str
    kind: str
    required: bool = False


def read_field(record: Column, name: str, kind: str) -> Column:
    """Read a variant's field as the SQL type `kind`; null if missing, invalid or out of range.

    Decimals round half away from zero. Apply `quote_lossy_numbers` before parsing the record, so
    that they round from their original digits and numbers in string fields keep their source text.
    """
    return let(
        try_variant_get(record, f"$.{name}", _raw_type(kind)), partial(_read, kind=kind)
    )


def read_fields(record: Column, fields: Sequence[Field], prefix: str = "") -> Column:
    """Chain `extract_raw_fields`, `cast_fields` and `with_parse_errors` for use inside an array."""

    def cast_and_validate(raw: Column) -> Column:
        return let(
            cast_fields(raw, fields),
            lambda values: with_parse_errors(raw, values, fields, prefix),
        )

    return let(extract_raw_fields(record, fields), cast_and_validate)


def extract_raw_fields(record: Column, fields: Sequence[Field]) -> Column:
    """Extract the fields from a variant in a single pass, avoiding one lookup per field."""
    schema = _build_struct_type({field.name: _raw_type(field.kind) for field in fields})
    return try_variant_get(record, "$", schema)


def cast_fields(raw: Column, fields: Sequence[Field]) -> Column:
    """Cast the output of `extract_raw_fields` to a struct of typed columns."""
    return struct(
        *(
            _read(_get_raw_value(raw, field), field.kind).alias(field.column)
            for field in fields
        )
    )


def with_parse_errors(
    raw: Column, values: Column, fields: Sequence[Field], prefix: str = ""
) -> Column:
    """Add `unreadable` to the typed `values`: the prefixed names of fields that failed to parse."""

    def has_parse_error(field: Field) -> Column:
        return isnull(values[field.column]) & isnotnull(
            _get_raw_value(raw, field).cast("string")
        )

    error_conditions = {
        prefix + field.name: has_parse_error(field)
        for field in fields
        if field.kind != "string"
    }
    columns = [values[field.column].alias(field.column) for field in fields]
    return struct(*columns, names_where(error_conditions).alias("unreadable"))


def _get_raw_value(raw: Column, field: Field) -> Column:
    return reduce(getitem, field.name.split("."), raw)


def _raw_type(kind: str) -> str:
    """Return the type to extract a field as.

    Integer fields stay variants: 2.0 casts to the string "2", so only its parsed type shows that
    it is not an integer.
    """
    return "variant" if kind in INTEGER_TYPES else "string"


def _build_struct_type(leaf_types: Mapping[str, str]) -> str:
    """Build a DDL struct type from leaf field types, treating dotted names as nested fields."""
    members: dict[str, dict[str, str]] = {}
    for name, kind in leaf_types.items():
        member, _, subpath = name.partition(".")
        members.setdefault(member, {})[subpath] = kind
    field_ddls = [
        f"`{name}`: {children.get('') or _build_struct_type(children)}"
        for name, children in members.items()
    ]
    return f"struct<{', '.join(field_ddls)}>"


def _read(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind in INTEGER_TYPES:
        variant_type = schema_of_variant(raw)
        from_text = regexp_extract(raw.cast("string"), INTEGER_PATTERN, 1).try_cast(
            kind
        )
        from_number = when(variant_type == "BIGINT", raw.try_cast(kind))
        return from_number.when(variant_type == "STRING", from_text)
    if kind.startswith("decimal"):
        return regexp_extract(raw, DECIMAL_PATTERN, 1).try_cast(kind)
    if kind == "timestamp":
        return _parse_timestamp(raw)
    raise ValueError(f"cannot read a JSON field as {kind}")


def _parse_timestamp(text: Column) -> Column:
    """Parse ISO 8601, defaulting the time and offset so the session time zone has no effect."""

    def fill_defaults(parts: Column) -> Column:
        defaults = enumerate(["00", "00", "00", "Z"], start=1)
        time_parts = [
            when(parts[i] == "", default).otherwise(parts[i]) for i, default in defaults
        ]
        hour, minute, second, offset = time_parts
        return concat(parts[0], lit("T"), concat_ws(":", hour, minute, second), offset)

    normalized = replace(text, lit(","), lit("."))
    parts = split(
        regexp_replace(normalized, ISO_8601_PATTERN, "$1-$2-$3,$4,$5,$6,$7"), ","
    )
    return when(
        text.rlike(ISO_8601_PATTERN), let(parts, fill_defaults).try_cast("timestamp")
    )
