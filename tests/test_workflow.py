"""End-to-end pipeline tests covering stage failures, persisted outputs and restarts."""

import gzip
import json
from pathlib import Path

import pytest

from exprlake.plans.curate import curate, read_curated
from exprlake.plans.ingest import ingest
from exprlake.plans.publish import WITHDRAWAL_NOTICE
from exprlake.plans.validate import Settings
from exprlake.plans.workflow import Lake
from tests.builders import (
    MATRIX,
    SHEET,
    rows_by_key,
    make_deliveries,
    delivery,
    make_manifest,
    md5,
    make_raw_layer,
    sorted_rows,
    snapshot_mtimes,
)

SPECIAL_CHARS_ID = "../a b/é+%"


def _raise_interrupted() -> None:
    raise InterruptedError


def _changed_layers(root_dir: str, mtimes_before: dict) -> set[str]:
    changed_paths = {
        path
        for path, mtime in snapshot_mtimes(root_dir).items()
        if mtimes_before.get(path) != mtime
    }
    return {path.partition("/")[0] for path in changed_paths}


def test_ingestion_is_idempotent_and_preserves_exact_bytes(spark, out):
    # Synthetic bytes that are invalid UTF-8 and have no trailing newline.
    non_utf8_bytes = b"\xef\xbb\xbfid\r\n\xff"
    inputs = make_deliveries(
        spark,
        delivery("good", non_utf8_bytes, counts_md5=md5(non_utf8_bytes).upper()),
        delivery("packed md5", counts_md5=md5(gzip.compress(MATRIX.encode(), mtime=0))),
        delivery("no md5", samples_md5=None),
        delivery("no sheet", samples_url="elsewhere", counts_md5=None),
        delivery("not gzip", counts_url="good/samples.txt"),
        delivery("no matrix", counts_url="elsewhere"),
    )
    ingest(*inputs, out)
    assert sorted_rows(ingest(*inputs, out), "run_id", "status") == [
        ("good", "PASS"),
        ("no matrix", "NO_COUNTS"),
        ("no md5", "SAMPLES_MISMATCH"),
        ("no sheet", "NO_SAMPLES"),
        ("not gzip", "BAD_GZIP"),
        ("packed md5", "COUNTS_MISMATCH"),
    ]
    paths = sorted(snapshot_mtimes(out), key=lambda path: Path(path).name)
    counts, manifest, samples = (Path(out, path).read_bytes() for path in paths)
    assert (counts, samples) == (non_utf8_bytes, SHEET.encode())
    assert json.loads(manifest)["sources"]["counts"]["md5"] == md5(non_utf8_bytes)


def test_runs_stop_at_first_failure_and_restart_reprocesses_only_changes(spark, out):
    deliveries = [
        delivery(SPECIAL_CHARS_ID, MATRIX.removesuffix("\n")),
        delivery("checksum", counts_md5="0"),
        delivery("encoding", MATRIX.encode() + b"\xff"),
        delivery("empty", "", ""),
        delivery("label", sheet=SHEET.replace("fasted", "")),
        delivery("key", MATRIX.replace("12", "11.5")),
        delivery("length", MATRIX.replace("900", "0.5")),
    ]
    lake = Lake(spark, out)
    initial_results = rows_by_key(lake.run(*make_deliveries(spark, *deliveries)))
    outcomes = {
        run_id: (row.outcome, str(row.reason).partition(":")[0])
        for run_id, row in initial_results.items()
    }
    assert outcomes == {
        SPECIAL_CHARS_ID: ("REPORTED", "None"),
        "checksum": ("INGEST_FAILED", "COUNTS_MISMATCH"),
        "encoding": ("VALIDATION_FAILED", "files_well_formed"),
        "empty": ("VALIDATION_FAILED", "matrix_leading_columns"),
        "label": ("VALIDATION_FAILED", "metadata_null_fraction"),
        "key": ("LOAD_FAILED", "duplicate_rows"),
        "length": ("QUALITY_FAILED", "gene_length_positive"),
    }
    assert initial_results["length"][-6:] == (2, 2, 4, 28, 2, 1)
    assert set(rows_by_key(lake.warehouse().runs)) == {SPECIAL_CHARS_ID, "length"}
    assert list(snapshot_mtimes(f"{out}/reports")) == [
        "run_id=..%2Fa+b%2F%C3%A9%2B%25/report.md"
    ]

    mtimes_before = snapshot_mtimes(out)
    assert (
        rows_by_key(lake.run(*make_deliveries(spark, *deliveries))) == initial_results
    )
    assert snapshot_mtimes(out) == mtimes_before

    lenient_lake = Lake(spark, out, Settings(null_limit=0.2))
    rerun_results = rows_by_key(
        lenient_lake.run(*make_deliveries(spark, *deliveries[:-1], delivery("length")))
    )
    assert (
        rerun_results["label"].outcome == rerun_results["length"].outcome == "REPORTED"
    )
    assert lenient_lake.warehouse().facts.count() == 12
    unchanged_mtimes = {
        path: mtime for path, mtime in mtimes_before.items() if "%2Fa+b" in path
    }
    assert (
        len(unchanged_mtimes) == 4
        and unchanged_mtimes.items() <= snapshot_mtimes(out).items()
    )


def test_interrupted_load_is_not_visible_and_restart_reruns_only_the_load(spark, out):
    runs = {
        "a": (MATRIX, SHEET, make_manifest()),
        "nameless": (MATRIX, SHEET, make_manifest(None)),
    }
    raw_layer = make_raw_layer(spark, {**runs, "no manifest": (MATRIX, SHEET, None)})
    with pytest.raises(InterruptedError):
        Lake(spark, out, before_publish=_raise_interrupted).load_raw(raw_layer)
    assert list(Path(out, "warehouse/fact_expression").rglob("*.parquet"))
    assert Lake(spark, out).warehouse().facts.isEmpty()

    mtimes_before = snapshot_mtimes(out)
    assert sorted_rows(Lake(spark, out).load_raw(raw_layer)) == [
        ("a", "study", "1", "c", "s", 2, 2, 4, 28)
    ]
    assert _changed_layers(out, mtimes_before) == {"warehouse", "progress"}

    mtimes_before = snapshot_mtimes(out)
    Lake(spark, out, Settings(null_limit=0.5)).load_raw(raw_layer)
    assert _changed_layers(out, mtimes_before) == {"validation", "progress"}


def test_restart_loads_inputs_reverted_after_interrupted_load(spark, out):
    def build_raw_layer(matrix: str):
        return make_raw_layer(spark, {"a": (matrix, SHEET, make_manifest())})

    Lake(spark, out).load_raw(build_raw_layer(MATRIX))
    with pytest.raises(InterruptedError):
        Lake(spark, out, before_publish=_raise_interrupted).load_raw(
            build_raw_layer(MATRIX + "13\t1\t50\t50\n")
        )
    assert sorted_rows(
        Lake(spark, out).load_raw(build_raw_layer(MATRIX)), "fact_rows", "total_count"
    ) == [(4, 28)]


def test_duplicate_content_is_skipped_only_after_passing_quality_gate(spark, out):
    failing_matrix = MATRIX.replace("900", "0.5")
    lake = Lake(spark, out)
    first_batch = [delivery("a"), delivery("b", failing_matrix)]
    lake.load_changed(*make_deliveries(spark, *first_batch))

    second_batch = [
        delivery("a again"),
        delivery("b again", failing_matrix),
        delivery("c", dataset="other"),
    ]
    plan_df = lake.load_changed(*make_deliveries(spark, *first_batch, *second_batch))
    assert sorted_rows(plan_df.drop("dataset")) == [
        ("a again", "SKIP", "a", 0),
        ("a", "SKIP", "a", 0),
        ("b again", "PROCESS", None, 4),
        ("b", "PROCESS", None, 4),
        ("c", "PROCESS", None, 4),
    ]
    mtimes_before = snapshot_mtimes(out)
    outcomes_df = lake.run(
        *make_deliveries(spark, *first_batch, *second_batch), skip_loaded=True
    )
    assert set(rows_by_key(outcomes_df)) == {"a", "b", "b again", "c"}
    assert (
        snapshot_mtimes(out) == mtimes_before and lake.warehouse().facts.count() == 16
    )


def test_newly_failing_run_withdraws_outputs_but_keeps_last_successful_load(spark, out):
    lake = Lake(spark, out)
    report_path = Path(out, "reports/run_id=a/report.md")

    def run_pipeline(matrix: str) -> str:
        return lake.run(*make_deliveries(spark, delivery("a", matrix))).first().outcome

    assert run_pipeline(MATRIX) == "REPORTED"
    assert run_pipeline(MATRIX + "x\n") == "VALIDATION_FAILED"
    assert read_curated(spark, f"{out}/curated").facts.isEmpty()
    assert report_path.read_text() == WITHDRAWAL_NOTICE
    assert lake.warehouse().facts.count() == 4
    source_lines_df = lake.raw_files(lake.warehouse().runs).matrix_lines.orderBy(
        "line_no"
    )
    assert [row.line for row in source_lines_df.collect()] == MATRIX.splitlines()

    assert run_pipeline(MATRIX) == "REPORTED" and "**PASS**" in report_path.read_text()
    assert read_curated(spark, f"{out}/curated").facts.count() == 4
    assert run_pipeline(MATRIX.replace("900", "0.5")) == "QUALITY_FAILED"
    assert report_path.read_text() == WITHDRAWAL_NOTICE


def test_curate_rerun_removes_newly_invalid_runs(spark, out):
    curate(
        make_raw_layer(spark, dict.fromkeys("abc", (MATRIX, SHEET, make_manifest()))),
        out,
    )
    invalid_runs = {
        "a": (MATRIX + "x\n", SHEET, make_manifest()),
        "b": (MATRIX, SHEET, "{"),
    }
    results_df, _ = curate(make_raw_layer(spark, invalid_runs), out)
    assert sorted_rows(results_df, "run_id", "status") == [("a", "FAIL"), ("b", "FAIL")]
    assert sorted_rows(read_curated(spark, out).facts, "run_id") == [("c",)] * 4


def test_spark_job_count_is_bounded_for_single_delivery(spark, out):
    sc = spark.sparkContext
    inputs = make_deliveries(spark, delivery("a"))
    sc.setJobGroup(out, "one delivery")
    Lake(spark, out).run(*inputs).collect()
    sc.setJobGroup("", "")
    assert len(sc.statusTracker().getJobIdsForGroup(out)) <= 93
