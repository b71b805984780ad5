"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from exprlake.sources.tables import SCHEMAS


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in a folder."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    return conn


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = (
        f
        for f in table.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                np.asarray(actual_col),
                np.asarray(expected_col),
                1e-9,
                1e-9,
                equal_nan=True,
            )
            matches &= np.asarray(actual_col.is_null()) == np.asarray(
                expected_col.is_null()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ],
                bool,
            )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows: {actual.take(mismatches[:2]).to_pylist()} "
            f"instead of {expected.take(mismatches[:2]).to_pylist()}"
        )


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that a DataFrame equals the result of a DuckDB query over the tables in a folder."""
    with connect(folder) as conn:
        assert_same_table(df.toArrow(), conn.sql(sql).to_arrow_table())
