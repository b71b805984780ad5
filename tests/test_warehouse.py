"""Tests for star schema loads, quality gates, reports and exports."""

import json
from pathlib import Path

import pytest

from exprlake.operators.quality import run_quality_checks
from exprlake.operators.summaries import run_contents
from exprlake.plans import records
from exprlake.plans.curate import curate, read_curated
from exprlake.plans.gate import (
    StageFailed,
    gate,
    raise_on_failure,
    read_quality_results,
)
from exprlake.plans.load import WAREHOUSE_TABLES, load, read_warehouse, refresh_current
from exprlake.plans.publish import export_matrices, write_reports
from exprlake.plans.validate import Settings
from exprlake.queries.warehouse import GATE_SCRIPTS, sql_gated_reports
from exprlake.queries.warehouse_sql import QUALITY_SUITE, RUN_REPORT
from exprlake.sinks.table_set import TableSet
from exprlake.skew import LookupTable
from exprlake.sources.tables import Star
from tests.builders import (
    at,
    rows_by_key,
    make_manifest,
    make_raw_layer,
    sorted_rows,
    run_rows,
    snapshot_mtimes,
    make_star_schema,
    table,
)
from tests.comparison import connect

COMPLETENESS_CHECK = "expression_matrix_complete"

EXPECTED_REPORT = """\
# Pipeline run report

## Run

- Run ID: `good`
- Dataset: `étude`
- Pipeline version: `None`
- Loaded at: `2025-03-01 01:30:00`
- Count matrix SHA-256: `c`
- Metadata SHA-256: `s`

## Warehouse

- Genes: **2**
- Samples: **2**
- Expression rows: **4**

## Sample groups

| Group | Samples |
| --- | ---: |
| glial.control | 2 |

## Data quality

- Checks run: **8**
- Failed checks: **0**
- Status: **PASS**
"""


def _replace_value(run: dict, table_name: str, column_index: int, value) -> dict:
    """Return a copy of the run with one value replaced in the first row of the given table."""
    first_row, *other_rows = run[table_name]
    return {
        **run,
        table_name: [
            (*first_row[:column_index], value, *first_row[column_index + 1 :]),
            *other_rows,
        ],
    }


def _keep_rows(run: dict, table_name: str, *indices: int) -> dict:
    return {**run, table_name: [run[table_name][index] for index in indices]}


def _totals(spark, warehouse_dir: str) -> list[tuple]:
    return sorted_rows(
        run_contents(read_warehouse(spark, warehouse_dir)),
        "run_id",
        "fact_rows",
        "total_count",
    )


@pytest.fixture(scope="module")
def faulty(spark) -> Star:
    """Build a star schema with one clean run and one run per synthetic data quality issue."""
    return make_star_schema(
        spark,
        run_rows("clean"),
        _replace_value(run_rows("null gene"), "dim_gene", 1, None),
        _replace_value(run_rows("zero length"), "dim_gene", 2, 0),
        _replace_value(run_rows("null length"), "dim_gene", 2, None),
        _replace_value(run_rows("null label"), "dim_sample", 3, None),
        _replace_value(run_rows("negative"), "fact_expression", 4, -1),
        _replace_value(
            _replace_value(run_rows("lost"), "fact_expression", 1, 99),
            "fact_expression",
            2,
            None,
        ),
        _keep_rows(run_rows("cancelled"), "fact_expression", 0, 0, 1, 2),
        _keep_rows(run_rows("gap"), "fact_expression", 0, 1, 2),
        _keep_rows(run_rows("gene twice"), "dim_gene", 0, 0, 1),
        _keep_rows(run_rows("unlisted"), "dim_run"),
    )


def test_invalid_runs_fail_expected_quality_checks(faulty):
    results_df = run_quality_checks(faulty)
    assert sorted_rows(results_df.where("status = 'FAIL'").drop("status")) == [
        ("cancelled", "expression_key_unique", 4, 1),
        ("gap", COMPLETENESS_CHECK, 1, 1),
        ("gene twice", COMPLETENESS_CHECK, 1, 1),
        ("lost", "expression_key_unique", 4, 1),
        ("lost", "gene_relationship_valid", 4, 1),
        ("lost", "sample_relationship_valid", 4, 1),
        ("negative", "expression_non_negative", 4, 1),
        ("null gene", "gene_id_not_null", 2, 1),
        ("null gene", "gene_relationship_valid", 4, 2),
        ("null label", "sample_metadata_complete", 2, 1),
        ("zero length", "gene_length_positive", 2, 1),
    ]
    assert ("gene twice", "gene_relationship_valid", 6, 0, "PASS") in sorted_rows(
        results_df
    )


def test_loads_only_runs_that_satisfy_constraints(spark, faulty, out):
    rejected_df = load(faulty, out).where("status = 'FAIL'")
    assert sorted_rows(
        rejected_df, "run_id", "null_rows", "duplicate_rows", "orphan_rows"
    ) == [
        ("cancelled", 0, 1, 0),
        ("gene twice", 0, 1, 0),
        ("lost", 1, 0, 1),
        ("null gene", 1, 0, 2),
        ("null label", 1, 0, 0),
        ("null length", 1, 0, 0),
        ("unlisted", 0, 0, 4),
    ]
    for df in TableSet(spark, out, WAREHOUSE_TABLES).read_together(*WAREHOUSE_TABLES):
        assert {row.run_id for row in df.collect()} == {
            "clean",
            "gap",
            "negative",
            "zero length",
        }


def test_reload_overwrites_run_unless_load_fails_or_is_interrupted(spark, out):
    def raise_interrupted():
        raise InterruptedError

    load(make_star_schema(spark, run_rows("a"), run_rows("b")), out)
    load(
        make_star_schema(
            spark,
            run_rows("a", count=1),
            _keep_rows(run_rows("b", count=9), "dim_gene"),
        ),
        out,
    )
    with pytest.raises(InterruptedError):
        load(
            make_star_schema(spark, run_rows("a", count=7), run_rows("c")),
            out,
            raise_interrupted,
        )
    assert _totals(spark, out) == [("a", 4, 4), ("b", 4, 20)]
    assert read_warehouse(spark, out).facts.count() == 8


@pytest.mark.parametrize("order", [(0, 1, 2, 1), (2, 1, 0)])
def test_current_run_is_independent_of_batch_order(spark, out, order):
    batches = (
        [run_rows("old", hour=1), run_rows("other", "second")],
        [
            run_rows("tie b", hour=2),
            _keep_rows(run_rows("broken", hour=3), "dim_sample"),
        ],
        [run_rows("tie a", hour=2, count=2)],
    )
    for batch_index in order:
        refresh_current(make_star_schema(spark, *batches[batch_index]), out)
    assert _totals(spark, out) == [("other", 4, 20), ("tie a", 4, 8)]
    assert read_warehouse(spark, out).genes.count() == 4
    superseded_runs = LookupTable.of_keys(table(spark, "run_id string", [("old",)]))
    assert read_warehouse(spark, out, superseded_runs).facts.isEmpty()


def test_quality_gate_saves_all_results_before_failing(spark, faulty, out):
    with pytest.raises(StageFailed, match="8 did not pass"):
        raise_on_failure(gate(faulty, out))
    saved_results = [
        json.loads(line)
        for p in Path(out).rglob("*.json")
        for line in p.read_text().splitlines()
    ]
    assert len(saved_results) == 11
    assert all(
        len(result["checks"]) == 8 and list(result) == sorted(result)
        for result in saved_results
    )


def test_writes_reports_only_for_passing_runs(spark, out):
    passing_run = _replace_value(run_rows("good", "étude", 1.5), "dim_run", 2, None)
    star = make_star_schema(spark, passing_run, run_rows("bad", count=-1))
    gate(star, f"{out}/quality")
    write_reports(star, read_quality_results(spark, f"{out}/quality"), f"{out}/reports")
    assert list(snapshot_mtimes(f"{out}/reports")) == ["run_id=good/report.md"]
    assert (
        Path(out, "reports/run_id=good/report.md").read_text("utf-8") == EXPECTED_REPORT
    )


def test_export_and_curate_round_trip(spark, small_tables, out):
    original = Star.read(spark, small_tables)
    exported = export_matrices(original, f"{out}/export")
    files = {
        run_dir.name.removeprefix("run_id="): (
            *(
                (run_dir / name).read_text("utf-8")
                for name in ("counts.txt", "samples.txt")
            ),
            make_manifest(),
        )
        for run_dir in Path(out, "export").glob("run_id=*")
    }
    assert files
    curate(make_raw_layer(spark, files), f"{out}/curated", Settings(null_limit=1))
    expected = original.only(exported)
    actual = read_curated(spark, f"{out}/curated")
    assert sorted_rows(actual.genes) == sorted_rows(expected.genes)
    assert sorted_rows(actual.facts.drop("written_at")) == sorted_rows(
        expected.facts.drop("written_at")
    )
    columns = "run_id", "sample_id", "file_name"
    assert sorted_rows(actual.samples, *columns) == sorted_rows(
        expected.samples, *columns
    )


def test_gene_catalog_merge_is_idempotent_and_order_independent(spark, out):
    newer = make_star_schema(
        spark,
        _keep_rows(
            _replace_value(run_rows("new", hour=5), "dim_gene", 2, 950), "dim_gene", 0
        ),
    )
    older = make_star_schema(spark, run_rows("old"))
    for batch in (newer, older, older):
        records.merge_gene_catalog(batch.runs, batch.genes, out)
    assert sorted_rows(records.read_gene_catalog(spark, out)) == [
        (11, 950, "new", at(0), 900, 950),
        (12, 1700, "old", at(0), 1700, 1700),
    ]


def test_audit_document_load_is_idempotent(spark, out):
    timestamp = at(0).replace(microsecond=7)
    rows = [
        ("a", "load", timestamp, '{"tables": {"dim_gene": 3}}'),
        ("b", "load", timestamp, '{"cut'),
    ]
    records.load_audit_documents(table(spark, "stage_results", rows * 2), out)
    mtimes_before = snapshot_mtimes(out)
    rerun_results = rows_by_key(
        records.load_audit_documents(table(spark, "stage_results", rows), out)
    )
    assert snapshot_mtimes(out) == mtimes_before
    assert (rerun_results["a"].genes, rerun_results["b"].accepted) == (3, False)

    accepted_doc, rejected_doc = (
        json.loads(
            "".join(path.read_text() for path in Path(out, name).rglob("*.json"))
        )
        for name in records.AUDIT_TABLES
    )
    assert list(accepted_doc) == sorted(accepted_doc) and accepted_doc["status"] is None
    assert rejected_doc["body"] == '{"cut'


def test_gated_reports_match_duckdb(spark, tables):
    with connect(tables) as conn:
        scripts = dict(conn.sql("FROM check_scripts").fetchall())
        results = (conn.sql(scripts[name]).to_arrow_table() for name in GATE_SCRIPTS)
        checks = [row for result in results for row in result.to_pylist()]
        checks += conn.sql(QUALITY_SUITE).to_arrow_table().to_pylist()
        report_lines = sorted(conn.sql(RUN_REPORT).fetchall())
    reports_by_run = rows_by_key(sql_gated_reports(spark, tables))
    assert {row.status for row in reports_by_run.values()} == {"PASS", "FAIL"}
    for run_id, row in reports_by_run.items():
        failure_flags = [
            check["status"] != "PASS"
            for check in checks
            if check.get("run_id", run_id) == run_id
        ]
        report = "\n".join(
            line for line_run_id, _, line in report_lines if line_run_id == run_id
        )
        report = report.replace(
            "Checks run: **8**", f"Checks run: **{len(failure_flags)}**"
        )
        expected_outcome = ("FAIL", None) if any(failure_flags) else ("PASS", report)
        assert row[1:] == (len(failure_flags), sum(failure_flags), *expected_outcome)
