"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.odd_data import SCHEMAS


def to_multiset(df: DataFrame) -> Counter:
    """Collect a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    assert to_multiset(df) == Counter(expected)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows are equal, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    if actual.columns == expected.columns:
        return
    for got, want in zip(_to_tuples(actual), _to_tuples(expected)):
        assert got == want or all(map(_values_match, got, want)), f"{got} != {want}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))
