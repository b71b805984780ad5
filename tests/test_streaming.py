"""Test streaming jobs with out-of-order input, multiple micro-batches and failure recovery."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from exprlake.queries import streams, streams_sql
from exprlake.sinks.table_set import Batch, TableSet
from exprlake.sources.tables import read_table, stream_table
from exprlake.streaming import deliveries, facts, run_board, runner
from tests.builders import arrow_table, at, sorted_rows
from tests.comparison import assert_matches_sql


def _write_input_file(folder: str, table_name: str, part: int, rows: pa.Table) -> None:
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{part}.parquet")


@pytest.fixture
def feed(spark, tables, tmp_path, monkeypatch):
    """Return a helper that runs a streaming job on its inputs in three parts, injecting failures.

    The job fails once before a commit and once just after. Compaction runs before the last part.
    """
    monkeypatch.setattr(runner, "MAX_LIVE_BATCHES", 2)
    original_commit = Batch.commit

    def fail_before_commit(batch):
        raise InterruptedError("stopped for the test")

    def fail_after_commit(batch):
        original_commit(batch)
        fail_before_commit(batch)

    def run_with_failures(start_query, *table_names: str) -> None:
        input_dir = str(tmp_path / "inbox")

        def process_available():
            start_query(
                *(stream_table(spark, input_dir, name, 1) for name in table_names)
            ).awaitTermination()

        for part, failing_commit in enumerate(
            (fail_before_commit, fail_after_commit, None)
        ):
            for name in table_names:
                rows = pq.read_table(f"{tables}/{name}.parquet")
                order = np.random.default_rng(3).permutation(len(rows))
                _write_input_file(input_dir, name, part, rows.take(order[part::3]))
            if failing_commit:
                with monkeypatch.context() as patch:
                    patch.setattr(Batch, "commit", failing_commit)
                    with pytest.raises(
                        StreamingQueryException, match="stopped for the test"
                    ):
                        process_available()
            process_available()

    return run_with_failures


@pytest.fixture
def dimensions(spark, tables):
    return read_table(spark, tables, "dim_gene"), read_table(
        spark, tables, "dim_sample"
    )


def test_fact_upsert(spark, tables, feed, out):
    feed(lambda stream_df: facts.upsert_facts(stream_df, out), "fact_expression")
    assert_matches_sql(
        facts.read_facts(spark, out), streams_sql.STREAM_FACT_UPSERT, tables
    )
    rejected_sql = """FROM fact_expression EXCEPT ALL
        FROM fact_expression WHERE COLUMNS(*) IS NOT NULL AND expression_value >= 0"""
    quarantine_df = TableSet(spark, out, facts.FACT_TABLES).read("quarantine")
    assert_matches_sql(quarantine_df.drop("reason"), rejected_sql, tables)


def test_upsert_does_not_overwrite_newer_fact_with_older(spark, tmp_path, out):
    updates = [(5, 2, "b"), (9, 1, "a"), (-1, 9, "a"), (5, 2, "a"), (4, 2, "a")]
    for part, (count, hour, library) in enumerate(updates):
        fact = arrow_table("fact_expression", [("r", 1, "s", library, count, at(hour))])
        _write_input_file(tmp_path, "fact_expression", part, fact)
    stream_df = stream_table(spark, str(tmp_path), "fact_expression", files_per_batch=1)
    facts.upsert_facts(stream_df, out).awaitTermination()
    assert sorted_rows(facts.read_facts(spark, out)) == [("r", 1, "s", "a", 5, at(2))]


def test_micro_batch_reads_and_rewrites_only_affected_buckets(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_LIVE_BATCHES", 2)
    table_set = TableSet(spark, out, facts.FACT_TABLES)
    scanned_parts = []
    original_scan = TableSet.scan

    def upsert_batch(part: int, runs: list[str]) -> None:
        rows = arrow_table(
            "fact_expression", [(run, 1, "s", "l", part, at(part)) for run in runs]
        )
        _write_input_file(tmp_path, "fact_expression", part, rows)
        stream_df = stream_table(spark, str(tmp_path), "fact_expression")
        facts.upsert_facts(stream_df, out).awaitTermination()

    upsert_batch(0, [f"run{n}" for n in range(1600)])
    initial_parts = table_set.parts("facts")
    updated_runs = [
        row.run_id for row in table_set.scan("facts", initial_parts[:1]).collect()
    ]
    assert len(initial_parts) > 1 and len(updated_runs) > 256

    monkeypatch.setattr(
        TableSet,
        "scan",
        lambda *args: scanned_parts.extend(args[2]) or original_scan(*args),
    )
    upsert_batch(1, updated_runs)
    upsert_batch(2, updated_runs[1:])
    written_parts = set(table_set.parts("facts")) - set(initial_parts)
    assert {part.bucket for part in [*scanned_parts, *written_parts]} == {
        initial_parts[0].bucket
    }
    assert table_set.has("compacted") and len(written_parts) == 3
    counts = dict(
        facts.read_facts(spark, out).groupBy("expression_value").count().collect()
    )
    assert counts == {0: 1600 - len(updated_runs), 1: 1, 2: len(updated_runs) - 1}


def test_quality_monitor(spark, tables, feed, dimensions, out):
    feed(
        lambda stream_df: facts.monitor_quality(stream_df, *dimensions, out),
        "fact_expression",
    )
    hourly_df = facts.read_hourly_quality(spark, out)
    assert_matches_sql(hourly_df, streams_sql.STREAM_QUALITY_MONITOR, tables)


def test_run_completion(tables, feed, dimensions, out):
    feed(
        lambda stream_df: facts.track_completion(stream_df, *dimensions, out),
        "fact_expression",
    )
    progress_df = facts.read_completion(*dimensions, out)
    assert_matches_sql(progress_df, streams_sql.STREAM_RUN_COMPLETION, tables)


def test_run_board(spark, tables, feed, out):
    feed(lambda stream_df: run_board.track_stages(stream_df, out), "stage_results")
    assert_matches_sql(
        run_board.read_board(spark, out), streams_sql.STREAM_RUN_STATUS, tables
    )


def test_delivery_verification(spark, tables, feed, out):
    feed(
        lambda *stream_dfs: deliveries.verify_arrivals(*stream_dfs, out),
        "source_requests",
        "source_files",
    )
    single_batch_df = streams.stream_ingest_sources(spark, tables)
    assert sorted_rows(deliveries.read_delivery_statuses(spark, out)) == sorted_rows(
        single_batch_df
    )


def test_matrix_curation(spark, tables, feed, out):
    feed(lambda stream_df: deliveries.curate_arrivals(stream_df, out), "source_files")
    files_df = deliveries.read_curated_files(spark, out)
    assert sorted_rows(files_df) == sorted_rows(
        streams.stream_curate_matrices(spark, tables)
    )
    quarantine_df = (
        TableSet(spark, out, deliveries.MATRIX_TABLES).read("quarantine").dropna()
    )
    assert sorted_rows(quarantine_df, "url") == sorted_rows(
        files_df.where("status != 'CURATED'"), "url"
    )
