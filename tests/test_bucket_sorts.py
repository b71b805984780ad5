"""Tests that the number of fact rows sorted per task is bounded during a load."""

from pathlib import Path

import pyarrow.parquet as pq

from exprlake.plans import load
from exprlake.plans.workflow import Lake
from exprlake.sinks import table_set
from exprlake.skew import LookupTable
from tests.builders import make_deliveries, delivery, sorted_rows, table


def test_bucket_sort_splits_large_run_across_tasks(spark, out, monkeypatch):
    for module in (load, table_set):
        monkeypatch.setattr(module, "ROWS_PER_SORT", 500, raising=False)
    names = [f"S{n}" for n in range(400)]
    rows = [
        ["EntrezGeneID", "Length", *names],
        *([str(n), "9", *400 * "1"] for n in range(10)),
    ]
    matrix = "".join("\t".join(row) + "\n" for row in rows)
    sheet = "FileName\tSampleName\tCellType\tStatus\n" + "".join(
        f"f\t{n}\tt\ts\n" for n in names
    )
    lake = Lake(spark, out)
    result = lake.run(
        *make_deliveries(spark, delivery("large", matrix, sheet), delivery("small"))
    )
    assert sorted_rows(result, "run_id", "expression_rows") == [
        ("large", 4000),
        ("small", 4),
    ]

    files = Path(out, "warehouse", "fact_expression").rglob("*.parquet")
    assert max(pq.ParquetFile(file).metadata.num_rows for file in files) < 750
    large_run = LookupTable.of_keys(table(spark, "run_id string", [("large",)]))
    assert lake.warehouse(large_run).facts.distinct().count() == 4000
