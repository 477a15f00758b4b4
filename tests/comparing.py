"""Helpers for comparing results with each other and with their reference SQL queries."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.catalog import load_duckdb_sql
from tillbook.sources.tables import TABLES

# Allow for floating-point error: summation order varies, and daily interest is a small difference of large balances.
TOLERANCE = 1e-9


def run_reference_sql(query_name: str, data_dir: Path | str) -> pa.Table:
    """Run the library's reference query ``query_name`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            if path.exists():
                # Parquet statistics exclude NaN; without can_have_nan, DuckDB would evaluate predicates from them alone.
                files = path / "*.parquet" if path.is_dir() else path
                conn.sql(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{files}', can_have_nan = true)"
                )
        return conn.sql(load_duckdb_sql(query_name)).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows of a result as dictionaries."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that two results, or lists of tuples, contain the same rows in any order. NaNs compare equal."""
    actual, expected = _sorted_rows(actual), _sorted_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _rows_match(actual_row, expected_row, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, query_name: str, data_dir: Path | str
) -> None:
    """Assert that a result has the same columns, types and rows as the reference query ``query_name``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(query_name, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _sorted_rows(result) -> list[tuple]:
    rows = (
        result
        if isinstance(result, list)
        else [tuple(record.values()) for record in to_records(result)]
    )
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _rows_match(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return actual == expected or all(
        _values_match(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
