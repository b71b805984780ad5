"""Test that an interrupted load reuses its per-run counts on restart unless its inputs changed."""

import pytest
from pyspark.sql import functions as F

from exprlake.operators.quality import run_tallies
from exprlake.plans import stages
from exprlake.plans.workflow import Lake
from tests.builders import MATRIX, SHEET, make_manifest, make_raw_layer, sorted_rows

RUNS = dict.fromkeys("ab", (MATRIX, SHEET, make_manifest()))


@pytest.fixture
def stopped(spark, out) -> Lake:
    def interrupt() -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        Lake(spark, out, before_publish=interrupt).load_raw(make_raw_layer(spark, RUNS))
    return Lake(spark, out)


def test_restart_does_not_recount_facts(spark, stopped, monkeypatch):
    fail_on_recount = F.raise_error(
        F.concat(F.lit("counted again: "), "fact_rows")
    ).isNull()
    monkeypatch.setattr(
        stages, "run_tallies", lambda star: run_tallies(star).where(fail_on_recount)
    )
    loaded_df = stopped.load_raw(make_raw_layer(spark, RUNS))
    assert sorted_rows(loaded_df, "run_id", "fact_rows") == [("a", 4), ("b", 4)]


def test_restart_recounts_changed_matrix(spark, stopped):
    duplicate_gene_run = {
        "b": (MATRIX.replace("12\t", "11.5\t"), SHEET, make_manifest())
    }
    loaded_df = stopped.load_raw(make_raw_layer(spark, RUNS | duplicate_gene_run))
    assert sorted_rows(loaded_df, "run_id", "fact_rows") == [("a", 4)]
