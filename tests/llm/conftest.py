"""Fixtures for the corpus operator tests."""

from collections.abc import Callable

import duckdb
import pytest
from pyspark.sql import DataFrame

from exprlake import skew
from exprlake.llm.tables import SCHEMAS
from tests.comparison import assert_same_table


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure, monkeypatch) -> None:
    """Run a test twice: with broadcast joins enabled, then with them disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        configure(
            {
                f"spark.sql.{prefix}autoBroadcastJoinThreshold": "-1"
                for prefix in ("", "adaptive.")
            }
        )


@pytest.fixture
def assert_matches_sql(tables) -> Callable[[DataFrame, str], None]:
    """Compare a DataFrame with a DuckDB query over the corpus tables, on the query's columns."""

    def assert_matches(df: DataFrame, sql: str) -> None:
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.execute(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
            expected = conn.sql(sql).to_arrow_table()
        assert_same_table(df.select(*expected.column_names).toArrow(), expected)

    return assert_matches
