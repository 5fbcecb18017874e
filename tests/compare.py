"""Order-insensitive comparison of results against DuckDB queries or expected rows."""

import math
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from turnmart.models.catalog import Model, get_facts, get_marts
from turnmart.runtime import run_concurrently
from turnmart.sources.warehouse import Warehouse

TABLES = ("daily_load", "next_load", "log_files", "log_lines", "token_prices")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps as UTC instants."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    normalized = [
        value.timestamp() if hasattr(value, "timestamp") else value for value in row
    ]
    exact_keys = [
        repr(key) for key, value in zip(normalized, row) if not isinstance(value, float)
    ]
    return exact_keys, [
        (index, value) for index, value in enumerate(row) if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-12) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_tables_match(
    warehouse: Warehouse, staging: DataFrame, models: Sequence[Model]
) -> None:
    """Assert that the warehouse tables match a full rebuild from ``staging``."""
    facts = {fact.table: fact.build(staging) for fact in get_facts(models)}
    expected = {
        **facts,
        **{mart.table: mart.build(facts[mart.source]) for mart in get_marts(models)},
    }
    run_concurrently(
        warehouse.spark,
        lambda t: assert_rows_equal(warehouse.read(t), expected[t]),
        expected,
    )


def assert_matches_sql(
    actual: pa.Table, sql: str, connection: duckdb.DuckDBPyConnection
) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the result of ``sql``."""
    expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_rows_equal(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
