"""Compare a query's result with that of its DuckDB SQL."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB over the tables of a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    rounded = [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]
    return exact, rounded


def sorted_rows(table: pa.Table) -> list[tuple]:
    """The rows as tuples, in an order that tiny differences between floats do not change."""
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(",")[0]) for field in table.schema]


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert the same columns and types, and the same rows as often, in any order."""
    found = actual.toArrow()
    assert _column_types(found) == _column_types(expected)
    for found_row, expected_row in zip(sorted_rows(found), sorted_rows(expected)):
        assert all(
            map(_values_equal, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert found.num_rows == expected.num_rows
