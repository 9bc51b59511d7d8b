"""Brute-force DuckDB SQL reference implementations of selected corpus queries, used in tests."""

from pathlib import Path


def get_corpus_sql(query_name: str) -> str:
    """Return the reference SQL for the named query. It expects the input tables as views."""
    return (Path(__file__).parent / f"{query_name}.sql").read_text(encoding="utf-8")
