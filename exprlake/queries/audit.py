"""Queries over the summaries saved by pipeline stages."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.operators import audit
from exprlake.plans import records
from exprlake.session import new_scratch_dir
from exprlake.sources.tables import read_table


def load_audit_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load all stage summaries into one audit dataset and quarantine the malformed ones."""
    stage_results = read_table(spark, folder, "stage_results")
    return records.load_audit_documents(stage_results, new_scratch_dir(spark, "audit"))


def quality_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly failure counts for each quality check."""
    return audit.quality_failure_trend(read_table(spark, folder, "stage_results"))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly completion counts, drop-off counts and durations for each stage."""
    return audit.stage_funnel(read_table(spark, folder, "stage_results"))


def stage_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each run's stages report the same row counts."""
    return audit.stage_count_reconciliation(read_table(spark, folder, "stage_results"))
