"""Streaming jobs for fact upserts, hourly data quality metrics and run completion tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exprlake.functions.labels import any_null, pass_if
from exprlake.functions.numbers import coalesce_zero
from exprlake.functions.times import utc_hour_start
from exprlake.packing import merge_packs, pack
from exprlake.sinks.table_set import Batch, TableSpec, TableSet
from exprlake.skew import LookupTable, sum_by_key, adaptive_skew_join, union_by_name
from exprlake.sources.tables import CELL_KEY, GENE_KEY, RUN_KEY, SAMPLE_KEY, SCHEMAS
from exprlake.streaming.runner import start_merge_stream

# Facts are overwritten per sample, so a batch does not have to rewrite an entire large run.
FACT_TABLES = {
    "samples": TableSpec("run_id string, sample_id string", SAMPLE_KEY, bucketed=True),
    "facts": TableSpec(
        SCHEMAS["fact_expression"], SAMPLE_KEY, "samples", bucketed=True
    ),
    "quarantine": TableSpec(f"{SCHEMAS['fact_expression']}, reason string"),
}

_NEWEST_FIRST = {
    "written_at": "descending",
    "expression_value": "descending",
    "library_name": "ascending",
}

_HOUR_KEY = ("run_id", "window_start")
_VIOLATION_COLUMNS = ("null_rows", "negative_rows", "unknown_genes", "unknown_samples")

HOURLY_QUALITY_TABLES = {
    "hours": TableSpec(
        "run_id string, window_start timestamp, facts long, null_rows long, negative_rows long, "
        "unknown_genes long, unknown_samples long, status string",
        _HOUR_KEY,
        bucketed=True,
    )
}

COMPLETION_TABLES = {
    "samples": TableSpec(
        "run_id string, sample_id string, cells long, filled_at timestamp",
        SAMPLE_KEY,
        bucketed=True,
    ),
    "cells": TableSpec(
        "run_id string, sample_id string, gene_id array<long>, written_at array<timestamp>",
        SAMPLE_KEY,
        "samples",
        bucketed=True,
    ),
    "runs": TableSpec(
        "run_id string, expected_cells long, received_cells long, status string, "
        "completed_at timestamp",
        RUN_KEY,
        bucketed=True,
    ),
}


def upsert_facts(
    facts: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest fact for each key, and quarantine facts with nulls or negative counts."""
    tables = TableSet(facts.sparkSession, folder, FACT_TABLES)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        reason = F.when(any_null(batch_df.columns), "null")
        reason = reason.when(F.col("expression_value") < 0, "negative")
        valid_facts = batch_df.where(reason.isNull())
        affected_samples = LookupTable.of_keys(valid_facts, SAMPLE_KEY)
        versions = valid_facts.unionByName(tables.read("facts", among=affected_samples))
        latest = merge_packs(
            pack(versions, SAMPLE_KEY), SAMPLE_KEY, "gene_id", **_NEWEST_FIRST
        )
        batch.write(
            facts=latest.select(
                *SAMPLE_KEY, F.inline(F.arrays_zip("gene_id", *_NEWEST_FIRST))
            ),
            samples=affected_samples.table,
            quarantine=batch_df.withColumn("reason", reason).where(
                F.isnotnull("reason")
            ),
        )

    return start_merge_stream(facts, tables, merge_batch, every)


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table maintained by :func:`upsert_facts`."""
    return TableSet(spark, folder, FACT_TABLES).read("facts")


def _distinct_keys(dimension: DataFrame, key: tuple[str, str]) -> DataFrame:
    return dimension.select(*key).dropna().distinct()


def monitor_quality(
    facts: DataFrame,
    genes: DataFrame,
    samples: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain counts of invalid and orphaned facts per run and UTC hour of ``written_at``."""
    tables = TableSet(facts.sparkSession, folder, HOURLY_QUALITY_TABLES)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_runs = LookupTable.of_keys(batch_df)
        windowed = batch_df.withColumn("window_start", utc_hour_start("written_at"))

        def count_orphans(
            dimension: DataFrame, key: tuple[str, str], count_col: str
        ) -> DataFrame:
            counts = windowed.groupBy("window_start", *key).agg(
                F.count("*").alias(count_col)
            )
            dim_keys = _distinct_keys(affected_runs.pick(dimension, key[1]), key)
            return adaptive_skew_join(counts, dim_keys, key, "left_anti").select(
                *_HOUR_KEY, count_col
            )

        flags = windowed.select(
            *_HOUR_KEY,
            F.lit(1).alias("facts"),
            any_null(batch_df.columns).alias("null_rows"),
            (F.col("expression_value") < 0).alias("negative_rows"),
        )
        orphans = count_orphans(genes, GENE_KEY, "unknown_genes"), count_orphans(
            samples, SAMPLE_KEY, "unknown_samples"
        )
        deltas = LookupTable(sum_by_key(_HOUR_KEY, flags, *orphans), _HOUR_KEY)
        totals = sum_by_key(
            _HOUR_KEY, deltas.table, tables.read("hours", among=deltas).drop("status")
        )
        batch.write(
            hours=totals.withColumn(
                "status", pass_if(F.greatest(*_VIOLATION_COLUMNS) == 0)
            )
        )

    return start_merge_stream(facts, tables, merge_batch, every)


def read_hourly_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Read the hourly metrics maintained by :func:`monitor_quality`."""
    return TableSet(spark, folder, HOURLY_QUALITY_TABLES).read("hours")


def _expected_cells(genes: DataFrame, samples: DataFrame) -> DataFrame:
    dim_counts = sum_by_key(
        RUN_KEY,
        _distinct_keys(genes, GENE_KEY).selectExpr("run_id", "1 AS genes"),
        _distinct_keys(samples, SAMPLE_KEY).selectExpr("run_id", "1 AS samples"),
    )
    dim_counts = dim_counts.where("genes > 0 AND samples > 0")
    return dim_counts.selectExpr("run_id", "genes * samples AS expected_cells")


def _run_progress(sample_progress: DataFrame, expected: DataFrame) -> DataFrame:
    """Aggregate per-sample cell counts by run and derive each run's completion status."""
    received = sample_progress.groupBy("run_id").agg(
        F.sum("cells").alias("received_cells"), F.max("filled_at").alias("filled_at")
    )
    is_complete = F.col("received_cells") == F.col("expected_cells")
    return received.join(expected, "run_id").withColumns(
        {
            "status": F.when(is_complete, "COMPLETE").otherwise("OPEN"),
            "completed_at": F.when(is_complete, F.col("filled_at")),
        }
    )


def _filter_known_genes(packed_cells: DataFrame, genes: DataFrame) -> DataFrame:
    """Filter each sample's arrays to its run's genes, dropping samples that have none left."""
    known_genes = merge_packs(
        pack(genes.select(*GENE_KEY).dropna(), RUN_KEY), RUN_KEY, "gene_id"
    )
    filter_expr = "filter(arrays_zip(gene_id, written_at), c -> NOT array_contains(strays, c.gene_id))"
    return (
        adaptive_skew_join(
            packed_cells, known_genes.withColumnRenamed("gene_id", "known"), RUN_KEY
        )
        # Wrap in explode so that array_except is evaluated once per sample, not once per gene.
        .withColumn("strays", F.explode(F.array(F.array_except("gene_id", "known"))))
        .where(F.size("strays") < F.size("gene_id"))
        .withColumn("cells", F.expr(filter_expr))
        .select(*SAMPLE_KEY, "cells.gene_id", "cells.written_at")
    )


def track_completion(
    facts: DataFrame,
    genes: DataFrame,
    samples: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track how many of each run's (gene, sample) pairs have a fact, and when the run completed."""
    tables = TableSet(facts.sparkSession, folder, COMPLETION_TABLES)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        affected_runs = LookupTable.of_keys(batch_df)
        run_genes = affected_runs.pick(genes, "gene_id")
        run_samples = affected_runs.pick(samples, "sample_id")
        sample_keys = batch_df.select(*SAMPLE_KEY).distinct()
        affected_samples = LookupTable(
            sample_keys.join(_distinct_keys(run_samples, SAMPLE_KEY), list(SAMPLE_KEY)),
            SAMPLE_KEY,
        )

        packed_cells = affected_samples.pick(
            pack(
                batch_df.select(*CELL_KEY, "written_at").dropna(subset=CELL_KEY),
                SAMPLE_KEY,
            )
        )
        packed_cells = packed_cells.unionByName(
            tables.read("cells", among=affected_samples)
        )
        earliest = merge_packs(
            packed_cells, SAMPLE_KEY, "gene_id", written_at="ascending"
        )
        batch.write(cells=_filter_known_genes(earliest, run_genes))

        progress_exprs = (
            "bigint(size(gene_id)) AS cells",
            "array_max(written_at) AS filled_at",
        )
        batch.write(
            samples=batch.read("cells").selectExpr(*SAMPLE_KEY, *progress_exprs)
        )

        unchanged_samples = affected_samples.join(
            tables.read("samples", among=affected_runs), "left_anti"
        )
        all_samples = union_by_name(batch.read("samples"), unchanged_samples)
        batch.write(
            runs=_run_progress(all_samples, _expected_cells(run_genes, run_samples))
        )

    return start_merge_stream(facts, tables, merge_batch, every)


def read_completion(genes: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """Read the progress maintained by :func:`track_completion`, including runs without facts."""
    started_runs = (
        TableSet(genes.sparkSession, folder, COMPLETION_TABLES)
        .read("runs")
        .drop("expected_cells")
    )
    runs = _expected_cells(genes, samples).join(started_runs, "run_id", "left")
    return runs.withColumn("received_cells", coalesce_zero("received_cells")).fillna(
        {"status": "OPEN"}
    )
