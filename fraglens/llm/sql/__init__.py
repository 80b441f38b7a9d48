"""Brute-force DuckDB reference implementations of some queries, used by the tests to verify results on the same tables."""

from importlib import resources


def get_query_sql(name: str) -> str:
    """Return the reference SQL for the named function in `fraglens.llm.queries`."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
