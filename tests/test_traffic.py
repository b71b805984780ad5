"""Shuffle volume tests for the large jobs, measured from the Spark event log."""

import json
import uuid
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprlake import skew
from exprlake.analysis import correlation, neighbours, normalization
from exprlake.operators.vectors import sample_vectors
from exprlake.plans import publish
from exprlake.queries import expression, models, streams, warehouse
from exprlake.session import checkpoint
from exprlake.sources.tables import Star
from tests.builders import run_rows, make_star_schema, table

RUNS, GENES, SAMPLES = 4, 400, 40
FACT_COUNT = RUNS * GENES * SAMPLES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write valid runs with synthetic counts and two samples per group, and return their path."""
    path = tmp_path_factory.mktemp("star")
    rng = np.random.default_rng(0)
    runs = []
    for run_id in map("run{}".format, range(RUNS)):
        rows = run_rows(run_id, dataset=run_id)
        timestamp = rows["dim_run"][0][-1]
        rows["dim_gene"] = [(run_id, gene_id, 1500) for gene_id in range(GENES)]
        rows["dim_sample"], rows["fact_expression"] = [], []
        for n in range(SAMPLES):
            labels = f"type{n // 4}", ("control", "treated")[n % 2]
            rows["dim_sample"].append((run_id, f"S{n}", "f", *labels, ".".join(labels)))
            rows["fact_expression"] += [
                (
                    run_id,
                    gene_id,
                    f"S{n}",
                    f"S{n}_FC{n % 3}_ACGT_L001_R1",
                    count,
                    timestamp,
                )
                for gene_id, count in enumerate(rng.integers(1, 500, GENES).tolist())
            ]
        runs.append(rows)
    for name, rows in make_star_schema(spark, *runs).by_name().items():
        rows.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture
def traffic(spark, tmp_path, monkeypatch, configure):
    """Run a job without broadcasts and return its result, shuffle rows and bytes, and CPU time."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    jvm, sc = spark._jvm, spark._jsc.sc()
    event_log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    event_log_conf.set("spark.eventLog.rolling.enabled", "false")

    def run_with_metrics(job, *args):
        log_name, metrics = uuid.uuid4().hex, Counter()
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            log_name,
            jvm.scala.Option.empty(),
            jvm.java.net.URI(tmp_path.as_uri()),
            event_log_conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            result = job(*args).toPandas()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for line in (tmp_path / log_name).read_text().splitlines():
            if task_metrics := json.loads(line).get("Task Metrics"):
                metrics["rows"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics["bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics["seconds"] += task_metrics["Executor CPU Time"] / 1e9
        assert metrics["rows"]
        return result, metrics

    return run_with_metrics


def test_batch_effect_removal_does_not_shuffle_per_iteration(spark, folder, traffic):
    result, metrics = traffic(models.remove_batch_effects, spark, folder)
    assert (
        result.corrected_log_cpm.count() == FACT_COUNT
        and metrics["rows"] < FACT_COUNT / 4
    )


def test_similarity_search_does_not_shuffle_profiles_per_split(spark, traffic):
    rng = np.random.default_rng(0)
    points = np.repeat(10 * rng.normal(size=(20, 8)), 50, axis=0) + rng.normal(
        size=(1000, 8)
    )
    rows = [(f"run{n % 7}", f"S{n}", point) for n, point in enumerate(points.tolist())]
    profiles_df = table(
        spark, "run_id string, sample_id string, profile array<double>", rows
    )
    result, metrics = traffic(
        lambda: neighbours.find_similar_samples(profiles_df, leaf=64, branches=4)
    )
    assert len(result) == 5 * len(rows) and metrics["rows"] < 50 * len(rows)


def test_run_completion_shuffles_samples_instead_of_facts(spark, folder, traffic):
    result, metrics = traffic(streams.stream_run_completion, spark, folder)
    assert (
        result.received_cells.sum() == FACT_COUNT and metrics["rows"] < FACT_COUNT / 4
    )


def test_foreign_key_check_skips_dimension_joins_for_valid_runs(spark, folder, traffic):
    result, metrics = traffic(warehouse.foreign_key_violations, spark, folder)
    assert result.empty and metrics["rows"] < FACT_COUNT / 4


def test_star_join_preaggregates_by_gene_before_final_shuffle(
    spark, folder, traffic, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result, metrics = traffic(warehouse.warehouse_sql, spark, folder)
    assert result.fact_rows.sum() == FACT_COUNT and metrics["rows"] < 2.6 * FACT_COUNT


def test_trimmed_mean_cpu_time_is_bounded_with_many_genes(spark, traffic):
    sample_id = F.col("id") % 2
    gene_id = F.floor(F.col("id") / 2)
    facts_df = spark.range(60_000).select(
        F.lit("run").alias("run_id"),
        gene_id.alias("gene_id"),
        sample_id.cast("string").alias("sample_id"),
        ((1 + sample_id) * (1 + gene_id % 97)).alias("expression_value"),
    )
    result, metrics = traffic(normalization.trimmed_mean_factors, facts_df)
    assert list(result.norm_factor) == pytest.approx([1, 1]) and metrics["seconds"] < 5


def test_count_models_shuffle_fit_results_but_not_facts(spark, folder, traffic):
    result, metrics = traffic(models.count_model_differential, spark, folder)
    assert (
        result.p_value.count() == RUNS * GENES * 10
        and metrics["rows"] < 0.75 * FACT_COUNT
    )


def test_primary_key_check_does_not_shuffle_every_key(spark, folder, traffic):
    result, metrics = traffic(warehouse.primary_key_violations, spark, folder)
    assert result.empty and metrics["rows"] < FACT_COUNT / 4


def test_export_shuffles_facts_at_most_once(spark, folder, traffic):
    result, metrics = traffic(warehouse.export_count_matrix, spark, folder)
    assert len(result) == RUNS * (GENES + 1) and metrics["rows"] < FACT_COUNT


def test_reports_do_not_shuffle_facts(spark, folder, traffic):
    result, metrics = traffic(warehouse.run_report, spark, folder)
    assert result.run_id.nunique() == RUNS and metrics["rows"] < FACT_COUNT / 4


def test_load_shuffles_facts_only_for_bucketing(spark, folder, traffic):
    result, metrics = traffic(warehouse.load_warehouse, spark, folder)
    assert (
        result.facts_loaded.sum() == FACT_COUNT and metrics["rows"] < 1.5 * FACT_COUNT
    )


def test_gated_reports_do_not_shuffle_facts(spark, folder, traffic):
    scripts = [(name, "SELECT 'PASS' AS status") for name in warehouse.GATE_SCRIPTS]
    table(spark, "check_scripts", scripts).write.parquet(
        f"{folder}/check_scripts.parquet"
    )
    result, metrics = traffic(warehouse.sql_gated_reports, spark, folder)
    assert result.report.count() == RUNS and metrics["rows"] < FACT_COUNT / 4


def test_upsert_shuffles_facts_only_for_bucketing(spark, folder, traffic):
    result, metrics = traffic(streams.stream_fact_upsert, spark, folder)
    assert len(result) == FACT_COUNT and metrics["rows"] < 1.5 * FACT_COUNT


def test_quality_gate_does_not_shuffle_facts(spark, folder, traffic):
    result, metrics = traffic(warehouse.quality_gate, spark, folder)
    assert list(result.status) == RUNS * ["PASS"] and metrics["rows"] < FACT_COUNT / 4


def test_quality_suite_does_not_shuffle_facts(spark, folder, traffic):
    result, metrics = traffic(warehouse.quality_suite, spark, folder)
    assert (
        list(result.status) == 8 * RUNS * ["PASS"] and metrics["rows"] < FACT_COUNT / 4
    )


def test_welch_tests_do_not_shuffle_group_means(spark, folder, traffic):
    result, metrics = traffic(expression.differential_expression, spark, folder)
    assert len(result) == FACT_COUNT / 4 and metrics["rows"] < FACT_COUNT / 3


def test_group_summaries_are_aggregated_locally_per_run(spark, folder, traffic):
    result, metrics = traffic(expression.group_expression_summary, spark, folder)
    assert result.samples.sum() == FACT_COUNT and metrics["rows"] < FACT_COUNT / 4


def test_sample_vectors_avoid_object_hash_aggregate(spark, folder, capsys):
    vectors_df = sample_vectors(spark.read.parquet(f"{folder}/fact_expression.parquet"))
    assert [row.genes for row in vectors_df.collect()] == RUNS * SAMPLES * [
        list(range(GENES))
    ]
    vectors_df.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def test_reports_do_not_shuffle_per_gene_rows(spark, folder, traffic):
    result, metrics = traffic(warehouse.run_report, spark, folder)
    assert result.run_id.nunique() == RUNS and metrics["rows"] < RUNS * GENES


def test_quality_gate_with_scripts_does_not_shuffle_per_gene_rows(
    spark, folder, traffic, out
):
    depth_sql = """SELECT run_id, if(sum(expression_value) > 0, 'PASS', 'FAIL') AS status
               FROM fact_expression GROUP BY run_id, sample_id"""
    scripts_df = table(spark, "check_scripts", [("depth.sql", depth_sql)])
    result, metrics = traffic(
        publish.gate_and_report, Star.read(spark, folder), scripts_df, out
    )
    assert (
        list(result.check_count) == RUNS * [8 + SAMPLES]
        and result.report.count() == RUNS
    )
    assert metrics["rows"] < RUNS * GENES


def test_quality_gate_does_not_shuffle_per_gene_rows(spark, folder, traffic):
    result, metrics = traffic(warehouse.quality_gate, spark, folder)
    assert list(result.status) == RUNS * ["PASS"] and metrics["rows"] < RUNS * GENES / 2


def test_quality_suite_does_not_shuffle_per_gene_rows(spark, folder, traffic):
    result, metrics = traffic(warehouse.quality_suite, spark, folder)
    assert (
        list(result.status) == 8 * RUNS * ["PASS"]
        and metrics["rows"] < RUNS * GENES / 2
    )


def test_correlation_replicates_samples_per_panel_instead_of_per_block(spark, traffic):
    counts = np.random.default_rng(0).integers(1, 500, (200, 12))
    fact_rows = [
        ("run", gene_id, f"S{n:03}", int(count))
        for (n, gene_id), count in np.ndenumerate(counts)
    ]
    schema = "run_id string, gene_id long, sample_id string, expression_value long"
    result, metrics = traffic(
        correlation.best_correlated, table(spark, schema, fact_rows), 3, 8
    )

    expected_corr = np.corrcoef(
        np.log2(1 + 1e6 * counts / counts.sum(axis=1, keepdims=True))
    )
    top_indices = np.argsort(-expected_corr, axis=1)[:, 1:4]
    result = result.sort_values(["sample_id", "rank"])
    assert list(result.other_sample_id) == [f"S{n:03}" for n in top_indices.ravel()]
    assert list(result.correlation) == pytest.approx(
        np.take_along_axis(expected_corr, top_indices, 1).ravel()
    )
    assert metrics["rows"] < 25 * len(counts)


def test_gated_reports_do_not_shuffle_per_sample_rows_for_unclustered_facts(
    spark, traffic, out
):
    rows = run_rows("wide")
    gene_ids = range(6)
    sample_ids = [f"S{n}" for n in range(1000)]
    timestamp = rows["dim_run"][0][-1]
    rows["dim_gene"] = [("wide", gene_id, 1500) for gene_id in gene_ids]
    rows["dim_sample"] = [
        ("wide", sample_id, "f", "t", "s", "t.s") for sample_id in sample_ids
    ]
    rows["fact_expression"] = [
        ("wide", gene_id, sample_id, "f", 5, timestamp)
        for gene_id in gene_ids
        for sample_id in sample_ids
    ]
    row_count_sql = (
        "SELECT if(count(*) = 6000, 'PASS', 'FAIL') AS status FROM fact_expression"
    )
    scripts_df = table(spark, "check_scripts", [("filled.sql", row_count_sql)])
    star = make_star_schema(spark, rows)
    unclustered_star = Star(
        star.runs, star.genes, star.samples, checkpoint(star.facts.repartition(6))
    )
    result, metrics = traffic(
        publish.gate_and_report, unclustered_star, scripts_df, out
    )
    assert (
        list(result.status) == ["PASS"]
        and "Expression rows: **6,000**" in result.report[0]
    )
    assert metrics["rows"] < len(sample_ids) / 4


def test_quality_gate_shuffle_bytes_are_bounded_for_unclustered_facts(
    spark, folder, traffic, tmp_path
):
    for name, df in Star.read(spark, folder).by_name().items():
        output_df = df.repartition(4, *df.columns) if name == "fact_expression" else df
        output_df.write.parquet(f"{tmp_path}/{name}.parquet")
    result, metrics = traffic(warehouse.quality_gate, spark, str(tmp_path))
    assert list(result.status) == RUNS * ["PASS"] and metrics["bytes"] < 2 * FACT_COUNT


def test_quality_suite_scans_and_shuffles_each_dimension_once(
    spark, folder, traffic, capsys
):
    warehouse.quality_suite(spark, folder).explain()
    assert capsys.readouterr().out.count("FileScan") == 4
    result, metrics = traffic(warehouse.quality_suite, spark, folder)
    assert (
        list(result.status) == 8 * RUNS * ["PASS"] and metrics["bytes"] < FACT_COUNT / 4
    )
