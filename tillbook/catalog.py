"""Look up jobs and their reference SQL queries by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from tillbook import plans, streaming


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs: public functions in ``plans`` and ``streaming`` that take ``(spark, source, ...)``."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if (
                    function.__module__ == module.name
                    and name[0] != "_"
                    and parameters[:2] == ["spark", "source"]
                ):
                    registry[name] = function
    return registry


@cache
def statements() -> dict[str, str]:
    """Return the contents of every ``.sql`` file in the package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.rglob("*.sql"))
    }


def load_duckdb_sql(name: str) -> str:
    """Return a self-contained DuckDB query for ``name``, over views named after the input tables.

    Each ``{file_stem}`` placeholder is recursively replaced with that file's query as a subquery.
    """
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{load_duckdb_sql(match[1])})",
        statements()[name],
    )
