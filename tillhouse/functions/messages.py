"""SQL expressions that format column values for audit log messages."""

from collections.abc import Mapping
from string import Formatter

from tillhouse.functions.times import EPOCH


def to_sql_literal(text: str) -> str:
    """Escape a Python string as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_message_sql(template: str, column_types: Mapping[str, str]) -> str:
    """Build a SQL expression that fills each `{column}` placeholder in a template.

    Strings are quoted, timestamps are formatted in UTC and null numbers are left empty.
    """
    formatters = {"string": _format_quoted, "timestamp": _format_utc}
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(to_sql_literal(text))
        if name:
            parts.append(formatters.get(column_types[name], _format_plain)(f"`{name}`"))
    return f"concat_ws('', array({', '.join(parts)}))"


def _format_plain(column: str) -> str:
    return f"string({column})"


def _format_quoted(column: str) -> str:
    """Format a string as a SQL literal, which makes blanks visible and can be pasted into a query.

    Embedded quotes and backslashes are doubled. A literal with backslashes gets the `E` prefix.
    """
    quote = to_sql_literal("'")
    backslash = to_sql_literal("\\")
    escaped = rf"regexp_replace({column}, '[\'\\\\]', '$0$0')"
    escape_prefix = f"if(contains({column}, {backslash}), 'E', '')"
    return f"coalesce(concat({escape_prefix}, {quote}, {escaped}, {quote}), 'NULL')"


def _format_utc(column: str) -> str:
    """Format a timestamp in UTC, e.g. `2024-06-01 12:30:00.5+00`."""
    return f"concat(string(timestampadd(MICROSECOND, unix_micros({column}), {EPOCH})), '+00')"
