"""Queries that run a streaming job over all available input and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.session import new_scratch_dir
from exprlake.sources.tables import read_table, stream_table
from exprlake.streaming import deliveries, facts, run_board


def _read_dimensions(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "dim_gene"), read_table(
        spark, folder, "dim_sample"
    )


def stream_ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each delivery as soon as its request and both its files have arrived."""
    output_dir = new_scratch_dir(spark, "deliveries")
    request_stream = stream_table(spark, folder, "source_requests")
    file_stream = stream_table(spark, folder, "source_files")
    deliveries.verify_arrivals(
        request_stream, file_stream, output_dir
    ).awaitTermination()
    return deliveries.read_delivery_statuses(spark, output_dir)


def stream_curate_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Validate incoming gzip matrices and append the valid ones to a long-format table."""
    output_dir = new_scratch_dir(spark, "matrices")
    file_stream = stream_table(spark, folder, "source_files")
    deliveries.curate_arrivals(file_stream, output_dir).awaitTermination()
    return deliveries.read_curated_files(spark, output_dir)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed facts by key, handling duplicate, late and corrected records."""
    output_dir = new_scratch_dir(spark, "facts")
    facts.upsert_facts(
        stream_table(spark, folder, "fact_expression"), output_dir
    ).awaitTermination()
    return facts.read_facts(spark, output_dir)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid and orphaned facts in the stream per run and hourly window."""
    output_dir = new_scratch_dir(spark, "monitor")
    fact_stream = stream_table(spark, folder, "fact_expression")
    facts.monitor_quality(
        fact_stream, *_read_dimensions(spark, folder), output_dir
    ).awaitTermination()
    return facts.read_hourly_quality(spark, output_dir)


def stream_run_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Track when each run has a fact for every gene and sample."""
    output_dir = new_scratch_dir(spark, "completion")
    dimensions = _read_dimensions(spark, folder)
    fact_stream = stream_table(spark, folder, "fact_expression")
    facts.track_completion(fact_stream, *dimensions, output_dir).awaitTermination()
    return facts.read_completion(*dimensions, output_dir)


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a status table with each run's last stage and the stage to resume from."""
    output_dir = new_scratch_dir(spark, "board")
    run_board.track_stages(
        stream_table(spark, folder, "stage_results"), output_dir
    ).awaitTermination()
    return run_board.read_board(spark, output_dir)
