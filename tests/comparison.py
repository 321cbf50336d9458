"""Helpers for comparing a DataFrame with another DataFrame or with a DuckDB query result."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starwake.sources import schemas

INPUT_TABLES = (
    *schemas.STORED_TABLES,
    schemas.API_RESPONSES,
    schemas.WATCHLIST,
    schemas.TREND_SELECTIONS,
)


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.read_parquet(
                str(Path(data_dir, f"{spec.name}.parquet"))
            ).create_view(spec.name)
        return connection.sql(query).to_arrow_table()


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns first so rounding errors can't reorder them."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_columns = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table.schema.field(name).type),
    )
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and order match and that the rows are equal, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
