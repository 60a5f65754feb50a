"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sheetmart.sources.tables import SCHEMAS, table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(statement))


def to_arrow_table(df: DataFrame | pa.Table) -> pa.Table:
    return df.toArrow() if isinstance(df, DataFrame) else df


def records(df: DataFrame | pa.Table) -> list[dict]:
    return to_arrow_table(df).to_pylist()


def to_sorted_tuples(df: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, optionally selecting only the given columns."""
    return sorted(
        (tuple(row[name] for name in columns or row) for row in records(df)), key=_order
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[dict]
) -> None:
    actual = to_arrow_table(actual)
    columns = actual.column_names
    if isinstance(expected, pa.Table):
        assert columns == expected.column_names
        expected = expected.to_pylist()
    assert all(set(row) == set(columns) for row in expected[:1])
    expected_rows = sorted(
        (tuple(row[name] for name in columns) for row in expected), key=_order
    )
    actual_rows = to_sorted_tuples(actual)
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, want)
        ), f"{columns}\n   got {got}\nwanted {want}"
    assert len(actual_rows) == len(expected_rows)


def _order(row: tuple) -> tuple:
    # Sort by floats last so that rounding error cannot reorder rows with different keys.
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        [isinstance(value, float) for value in row],
        exact_keys,
        [value for value in row if isinstance(value, float)],
    )


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, (int, float)):
        return math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-9)
    return got == want
