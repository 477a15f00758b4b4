"""Build Spark SQL expressions from Python values and convert expressions to DataFrame columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Dollar signs are also escaped, to prevent Spark's variable substitution of "${...}".
_ESCAPES = str.maketrans(
    {"\\": r"\\", "'": r"\'", "\t": r"\t", "\r": r"\r", "\n": r"\n", "$": r"\u0024"}
)


def literal(value: str | float | int | None) -> str:
    """Render ``value`` as a SQL literal. Floats get a ``D`` suffix so they parse as doubles rather than decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    return f"{value!r}D" if isinstance(value, float) else str(value)


def literal_list(values: Iterable) -> str:
    """Render ``values`` as comma-separated SQL literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def when(condition: str, value: str) -> str:
    """Build a CASE expression that returns ``value`` if ``condition`` is true, otherwise null."""
    return f"CASE WHEN {condition} THEN {value} END"


def look_up(key: str, expressions: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that looks up ``key`` in ``expressions``, falling back to ``default``."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {expression}"
        for value, expression in expressions.items()
    )
    return f"CASE {key} {branches} ELSE {default} END"


def columns(**expressions: str) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``select``, ``groupBy`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
