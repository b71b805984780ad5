"""End-to-end CLI tests that run commands on local files and check outputs and exit codes."""

import gzip
import json
from pathlib import Path

import pytest

from exprlake.cli import main
from exprlake.plans.curate import read_curated
from exprlake.queries.streams_sql import STREAM_QUALITY_MONITOR
from exprlake.streaming.facts import read_hourly_quality
from tests.builders import MATRIX, SHEET, md5, sorted_rows
from tests.comparison import assert_matches_sql


def _make_delivery(folder: Path, matrix: str = MATRIX) -> dict[str, str]:
    folder.mkdir()
    (folder / "counts.tsv.gz").write_bytes(gzip.compress(matrix.encode()))
    (folder / "sheet.tsv").write_text(SHEET)
    return {
        "dataset": "study",
        "counts_url": f"{folder}/counts.tsv.gz",
        "samples_url": f"{folder}/sheet.tsv",
        "counts_md5": md5(matrix.encode()),
        "samples_md5": md5(SHEET.encode()),
    }


def _run_cli(command: str, *extra_args: str) -> int:
    return main([*command.split(), *extra_args])


def test_single_delivery_end_to_end(spark, tmp_path, capsys):
    source_args = (
        "--dataset {dataset} --counts {counts_url} --samples {samples_url} "
        "--counts-md5 {counts_md5} --samples-md5 {samples_md5}"
    ).format(**_make_delivery(tmp_path / "in"))
    assert _run_cli(f"run {source_args} --out {tmp_path}/lake") == 0
    (report,) = tmp_path.glob("lake/reports/*/report.md")
    assert "| glial.fasted | 1 |" in report.read_text()

    warehouse = f"{tmp_path}/lake/warehouse"
    assert _run_cli(f"compact --warehouse {warehouse}") == 0
    query = (
        "SELECT sum(expression_value) + 1000 FROM fact_expression WHERE gene_id = :gene"
    )
    assert _run_cli(f"sql --warehouse {warehouse} --param gene 12", query) == 0
    assert "|1017" in capsys.readouterr().out
    assert _run_cli(f"sql --warehouse {warehouse}", "DROP TABLE dim_run") == 1

    assert (
        _run_cli(f"query library_qc_metrics --input {warehouse} --out {tmp_path}/qc")
        == 0
    )
    metrics_df = spark.read.parquet(f"{tmp_path}/qc")
    assert sorted_rows(metrics_df, "sample_id", "library_size") == [
        ("A.1", 13),
        ("B.2", 15),
    ]

    assert _run_cli(f"export --warehouse {warehouse} --out {tmp_path}/wide") == 0
    assert [path.read_text() for path in tmp_path.glob("wide/*/counts.txt")] == [MATRIX]


def test_stages_with_failed_runs_write_output_and_exit_1(spark, tmp_path, capsys):
    matrices = {
        "good": MATRIX,
        "short": MATRIX.replace("900", "0.5"),
        "invalid": MATRIX + "x\n",
    }
    requests = [
        {
            "run_id": run_id,
            "pipeline_version": "1",
            **_make_delivery(tmp_path / run_id, matrix),
        }
        for run_id, matrix in matrices.items()
    ]
    requests.append(
        {**requests[0], "run_id": "lost", "counts_url": f"{tmp_path}/absent.gz"}
    )
    (tmp_path / "requests.json").write_text("\n".join(map(json.dumps, requests)))
    (tmp_path / "good/depth.sql").write_text("SELECT 'FAIL' AS status FROM dim_run")

    steps = (
        ("ingest --requests {0}/requests.json --out {0}/raw", "NO_COUNTS"),
        ("validate --raw {0}/raw --out {0}/validation", "raw_gene_id_present"),
        ("curate --raw {0}/raw --out {0}/curated", '"run_id":"invalid"'),
        ("load --curated {0}/curated --out {0}/warehouse", ""),
        ("gate --warehouse {0}/warehouse --out {0}/quality", "gene_length_positive"),
        (
            "check --warehouse {0}/warehouse --scripts {0}/good --out {0}/checks",
            '"depth.sql"',
        ),
        (
            "report --warehouse {0}/warehouse --quality {0}/quality --out {0}/reports",
            "",
        ),
    )
    for command, expected_error in steps:
        assert _run_cli(command.format(tmp_path)) == bool(expected_error), command
        assert expected_error in capsys.readouterr().err
    assert [path.parent.name for path in tmp_path.glob("reports/*/*.md")] == [
        "run_id=good"
    ]


def test_validates_and_curates_file_pair_without_ingestion(spark, tmp_path, capsys):
    (tmp_path / "counts.tsv").write_text(MATRIX)
    (tmp_path / "sheet.tsv").write_bytes(gzip.compress(SHEET.encode()))
    args = f"--counts {tmp_path}/counts.tsv --samples {tmp_path}/sheet.tsv --out {tmp_path}"
    assert (
        _run_cli(f"validate {args}/checked") == _run_cli(f"curate {args}/curated") == 0
    )
    summary_df = spark.read.json(f"{tmp_path}/checked/summaries")
    assert sorted_rows(
        summary_df, "gene_count", "sample_count", "expression_value_count"
    ) == [(2, 2, 4)]
    assert read_curated(spark, f"{tmp_path}/curated").facts.count() == 4

    (tmp_path / "counts.tsv").write_text(MATRIX.replace("\t5", "\t-5"))
    assert _run_cli(f"curate {args}/curated") == 1
    assert "A-1_fc has negative counts" in capsys.readouterr().err
    assert read_curated(spark, f"{tmp_path}/curated").facts.isEmpty()


def test_custom_sql_checks_gate_report_generation(spark, tmp_path, capsys):
    request = {
        "run_id": "a",
        "pipeline_version": "1",
        **_make_delivery(tmp_path / "in"),
    }
    (tmp_path / "requests.json").write_text(json.dumps(request))
    script = tmp_path / "gate.sql"
    report = tmp_path / "lake/reports/run_id=a/report.md"
    command = (
        f"run --requests {tmp_path}/requests.json --sql {script} --out {tmp_path}/lake"
    )

    script.write_text("SELECT run_id, 'FAIL' AS status FROM pipeline_run")
    assert (
        _run_cli(command) == 1
        and "gate.sql" in capsys.readouterr().err
        and not report.exists()
    )
    script.write_text("SELECT 'PASS' AS status FROM dim_sample")
    assert _run_cli(command) == 0 and "Checks run: **10**" in report.read_text()

    lake_args = f"--warehouse {tmp_path}/lake/warehouse --out {tmp_path}/lake"
    assert (
        _run_cli(f"release {lake_args} --sql {script} --sql {tmp_path}/absent.sql") == 1
    )
    assert "PASS" not in report.read_text()


def test_stream_rerun_is_idempotent(spark, small_tables, out):
    command = f"stream quality --input {small_tables} --out"
    assert _run_cli(command, out) == _run_cli(command, out) == 0
    assert_matches_sql(
        read_hourly_quality(spark, out), STREAM_QUALITY_MONITOR, small_tables
    )


@pytest.mark.parametrize(
    "command",
    [
        "run --dataset d --out {0}",
        "validate --raw {0}/absent --out {0}",
        "curate --counts {0}/counts.tsv --out {0}",
        "load --curated {0}/absent --out {0}",
        "gate --warehouse {0}/absent --out {0}",
        "query sample_pca --input {0}/absent",
    ],
)
def test_rejects_incomplete_arguments_and_missing_folders(spark, tmp_path, command):
    with pytest.raises(SystemExit, match="2"):
        _run_cli(command.format(tmp_path))
