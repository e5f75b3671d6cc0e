"""Look up queries and their reference SQL definitions by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from loanlens.queries import (
    audits,
    balances,
    forecasts,
    fx,
    loading,
    reporting,
    streams,
    summaries,
)

QUERY_MODULES = (
    loading,
    reporting,
    audits,
    balances,
    summaries,
    forecasts,
    fx,
    streams,
)

_SQL_FOLDER = resources.files("loanlens.queries") / "sql"


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def _load_sql_with_dependencies(name: str, statements: dict[str, str]) -> None:
    """Add a statement to ``statements`` after recursively loading its ``-- uses:`` dependencies."""
    file = _SQL_FOLDER / f"{name}.sql"
    sql = (file if file.is_file() else _SQL_FOLDER / "parts" / file.name).read_text(
        "utf-8"
    )
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            if dependency not in statements:
                _load_sql_with_dependencies(dependency, statements)
    statements[name] = sql


def sql_definition(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the same tables, or None if it has none.

    The statements use row-by-row logic, favouring clarity over scalability, and assume the default
    ``as_of``. The tests compare each query's result against its reference SQL.
    """
    if not (_SQL_FOLDER / f"{name}.sql").is_file():
        return None
    statements = {}
    _load_sql_with_dependencies(name, statements)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
