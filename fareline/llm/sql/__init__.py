"""Brute-force reference implementations of the exact corpus queries in DuckDB SQL."""

from importlib import resources


def statement(name: str) -> str:
    """Load a query's SQL, which expects the input tables to be registered as views."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
