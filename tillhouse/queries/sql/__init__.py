"""What the queries return, stated a second time in DuckDB's SQL, for the tests to compare.

A file is named after its query and reads the input tables as views. `{{name}}` stands for the
subquery in `shared/name.sql`, which can use the `WITH` clauses around it.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def get_duckdb_sql(name: str) -> str:
    """The complete statement for a query."""
    text = (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda use: f"(\n{get_duckdb_sql(f'shared/{use[1]}')})", text
    )
