"""Tests that curated fact files are ordered by run_id without an extra sort of the fact rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from exprlake.plans.workflow import Lake
from tests.builders import (
    MATRIX,
    SHEET,
    make_deliveries,
    delivery,
    make_manifest,
    make_raw_layer,
)


@pytest.mark.parametrize("job", [Lake.load_changed, Lake.run, Lake.load_raw])
def test_facts_are_sorted_only_for_warehouse_bucketing(spark, out, monkeypatch, job):
    dataframe_cls = type(spark.range(0))
    sort_calls = []
    original_sort = dataframe_cls.sortWithinPartitions

    def sort_spy(df, *keys):
        if "expression_value" in df.columns:
            sort_calls.append(keys)
        return original_sort(df, *keys)

    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
    if job is Lake.load_raw:
        inputs = [
            make_raw_layer(
                spark, dict.fromkeys("dbfaec", (MATRIX, SHEET, make_manifest()))
            )
        ]
    else:
        inputs = make_deliveries(spark, *map(delivery, "dbfaec"))
    job(Lake(spark, out), *inputs).collect()
    assert sort_calls == [("bucket", "run_id")]
    files = Path(out, "curated", "expression").rglob("*.parquet")
    run_ids_per_file = [
        pq.ParquetFile(file).read()["run_id"].to_pylist() for file in files
    ]
    assert sum(map(len, run_ids_per_file)) == 24 and all(
        ids == sorted(ids) for ids in run_ids_per_file
    )
