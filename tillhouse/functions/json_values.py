"""Strict parsing of JSON text into Spark variants, and accessors for the parsed values."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    from_json,
    greatest,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tillhouse.functions.binding import let

MAX_NESTING_DEPTH = 3000
# JSON of this many characters, even excluding strings, may exceed the 128 MiB variant size limit.
LARGE_STRUCTURE_THRESHOLD = 2**24

# Standard JSON, with the parser's limits on strings, numbers and nesting raised.
HIGH_LIMIT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": str(MAX_NESTING_DEPTH + 1),
}

STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
# Numbers whose text round-trips through a variant unchanged.
LOSSLESS_NUMBER_PATTERN = r"(?!-0(?!\.))-?\d{1,18}+(?:\.\d{0,5}[1-9])?(?![\d.eE])"
# Matches from the previous match through the next lossy number, unless it is used as an object key.
NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{STRING_PATTERN}|{LOSSLESS_NUMBER_PATTERN})*+)({NUMBER_PATTERN})(?!\s*+:)'


def parse(text: Column, origin: Column | None = None) -> Column:
    """Parse the text into a variant, or return null unless it is exactly one standard JSON value.

    Input that the fast parser rejects is retried with higher limits. Input that may be valid but
    still exceeds the limits fails the job with an error naming its `origin`, rather than being
    misclassified as malformed.
    """

    def parse_with_fallback(json_text: Column) -> Column:
        source_name = lit("a text") if origin is None else origin
        error_message = concat(
            source_name, lit(" holds JSON too large or too deep to be parsed")
        )
        limit_error = when(
            _exceeds_parser_limits(json_text), raise_error(error_message)
        )
        return coalesce(
            _parse_strictly(json_text, try_parse_json),
            _parse_strictly(json_text, _parse_with_high_limits),
            limit_error,
        )

    return let(text, parse_with_fallback)


def quote_lossy_numbers(text: Column) -> Column:
    """Quote each number in the JSON text that a variant would round or reformat.

    Fields are parsed from their text, so quoting does not affect them. Invalid JSON stays invalid.
    """
    return regexp_replace(text, NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')


def get_variant(value: Column, path: str) -> Column:
    """Return the variant at a JSON path, or SQL null if missing. A JSON null is still a value."""
    return try_variant_get(value, path, "variant")


def get_text(value: Column, path: str = "$") -> Column:
    """Return the value at a JSON path as a string, or null if it is missing or a JSON null."""
    return try_variant_get(value, path, "string")


def get_array_elements(value: Column, path: str = "$") -> Column:
    """Return the array elements at a JSON path as variants, or null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def get_object_members(value: Column) -> Column:
    """Return an object's members as a map from key to variant, or null for non-objects."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object. The result is never null."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type: `object`, `array`, `string`, `number`, `boolean` or `null`."""

    def get_scalar_type(spark_type: Column) -> Column:
        return (
            when(spark_type == "STRING", "string")
            .when(spark_type == "BOOLEAN", "boolean")
            .when(spark_type == "VOID", "null")
            .when(spark_type.isNotNull(), "number")
        )

    return (
        when(is_object(value), "object")
        .when(get_array_elements(value).isNotNull(), "array")
        .otherwise(let(schema_of_variant(value), get_scalar_type))
    )


def to_json_string(text: Column) -> Column:
    """Encode the text as a quoted, escaped JSON string literal."""
    return let(
        to_json(F.array(text)), lambda array: substring(array, 2, length(array) - 2)
    )


def _parse_strictly(text: Column, parser: Callable[[Column], Column]) -> Column:
    """Parse a single JSON value, returning null if there is trailing content.

    Spark's parsers stop after the first value and ignore the rest. The text is therefore wrapped
    in an array with its own hash appended as a sentinel: the second element equals the sentinel
    only if nothing follows the first value.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = parser(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return let(
        wrapped,
        lambda pair: when(
            get_text(pair, "$[1]") == sentinel, get_variant(pair, "$[0]")
        ),
    )


def _parse_with_high_limits(text: Column) -> Column:
    return from_json(text, "variant", HIGH_LIMIT_PARSER_OPTIONS)


def _exceeds_parser_limits(text: Column) -> Column:
    """Return whether rejected text may be valid JSON that exceeds the parser's limits.

    True if it parses once its strings are emptied, or is balanced but too deep or too large.
    """

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, greatest(acc[1], depth))

    def check_structure(structure: Column) -> Column:
        def is_balanced_and_oversized(acc: Column) -> Column:
            too_large = length(structure) >= LARGE_STRUCTURE_THRESHOLD
            return (acc[0] == 0) & ((acc[1] > MAX_NESTING_DEPTH) | too_large)

        brackets = regexp_extract_all(structure, lit(r"[\[\]{}]"), 0)
        oversized = structure.rlike(r"\A\s*[\[{]") & aggregate(
            brackets, lit([0, 0]), track_depth, is_balanced_and_oversized
        )
        return (
            _parse_strictly(structure, _parse_with_high_limits).isNotNull() | oversized
        )

    return let(
        regexp_replace(text, rf'\G([^"]*+){STRING_PATTERN}', '$1""'), check_structure
    )
