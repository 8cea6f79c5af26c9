"""Discover the built-in queries and the reference SQL that independently verifies their results.

Each package defines its queries in `queries.py` and their DuckDB SQL in `sql/NAME.sql`. The SQL
expects the tables of a data folder as views and may use the shared CTEs in `terms.sql`.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_PACKAGES = [
    f"onblock.{name}"
    for name in ("plans", "operators", "quality", "analytics", "models", "streaming")
]


def discover_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session, a data folder and optional parameters."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a query to form a complete DuckDB statement."""
    ctes = resources.files("onblock").joinpath("terms.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement})"


def build_cross_check_sql() -> dict[str, str]:
    """Build a complete DuckDB statement for each query that has reference SQL."""
    return {
        file.name.removesuffix(".sql"): with_shared_ctes(file.read_text("utf-8"))
        for folder in (resources.files(package) / "sql" for package in _PACKAGES)
        if folder.is_dir()
        for file in folder.iterdir()
    }
