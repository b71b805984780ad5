"""Test filtering the star schema tables by run."""

import pytest
from pyspark.sql import functions as F

from exprlake import skew
from tests.builders import sorted_rows, run_rows, make_star_schema, table


@pytest.mark.parametrize("broadcast_bytes", [0, 100, 1000])
def test_passing_runs_are_independent_of_broadcast_threshold(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    passed_by_run = dict.fromkeys("abcd", True) | {"e": False, "f": None}
    results_df = table(
        spark, "run_id string, sound boolean", list(passed_by_run.items())
    )
    filtered = make_star_schema(spark, *map(run_rows, passed_by_run)).passing(
        results_df, F.col("sound")
    )
    for name, expected in (
        make_star_schema(spark, *map(run_rows, "abcd")).by_name().items()
    ):
        assert sorted_rows(filtered.by_name()[name]) == sorted_rows(expected)
