"""Audit reports built from the summaries saved by pipeline stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.json_text import is_json_object, parse_json_object
from exprlake.functions.labels import is_pass
from exprlake.functions.numbers import exact_sum, coalesce_zero
from exprlake.functions.times import utc_period_start
from exprlake.session import checkpoint
from exprlake.skew import exact_median
from exprlake.sources.documents import (
    CHECK_SCHEMA,
    ROW_COUNTS,
    STAGES,
    is_accepted,
    scan_summaries,
)


def quality_failure_trend(stage_results: DataFrame) -> DataFrame:
    """Count executions, failures, failing runs and records per UTC week and quality check."""
    documents = stage_results.where(F.col("stage") == "quality").distinct()
    # Parse each check separately, so that a malformed one does not discard the others.
    checks = F.when(
        is_json_object("body"),
        parse_json_object("body", "checks array<string>")["checks"],
    )
    executions = (
        documents.withColumn("text", F.explode(checks))
        .withColumn("check", parse_json_object("text", CHECK_SCHEMA))
        .select(
            utc_period_start("saved_at", "week").alias("week_start"),
            "run_id",
            "check.*",
        )
    )
    return executions.groupBy("week_start", "check_name").agg(
        F.count("*").alias("executions"),
        F.count_if(~is_pass()).alias("failures"),
        F.count_distinct(F.when(~is_pass(), F.col("run_id"))).alias("failing_runs"),
        *(
            exact_sum(coalesce_zero(name)).alias(name)
            for name in ("records_checked", "records_failed")
        ),
    )


def stage_funnel(stage_results: DataFrame) -> DataFrame:
    """Report, per UTC month and stage, how many runs finished it or stopped there, and its duration."""
    saved_at_micros = F.unix_micros("saved_at")
    finish_times = (
        stage_results.where(is_accepted())
        .groupBy("run_id")
        .agg(
            *(
                F.min(F.when(F.col("stage") == stage, saved_at_micros)).alias(stage)
                for stage in STAGES
            )
        )
    )
    last_stage = F.coalesce(
        *(F.when(F.isnotnull(stage), stage) for stage in reversed(STAGES))
    )
    start_times = (F.lit(None), *map(F.col, STAGES))
    stage_rows = (
        F.struct(
            F.lit(stage).alias("stage"),
            F.isnotnull(stage).alias("finished"),
            (last_stage == stage).alias("ended"),
            F.when(F.col(stage) >= start, (F.col(stage) - start) / 1e6).alias(
                "seconds"
            ),
        )
        for stage, start in zip(STAGES, start_times)
    )
    month = utc_period_start(F.timestamp_micros(F.least(*STAGES)), "month").alias(
        "month_start"
    )
    stage_rows = checkpoint(finish_times.select(month, F.inline(F.array(*stage_rows))))

    group_keys = ["month_start", "stage"]
    totals = stage_rows.groupBy(*group_keys).agg(
        F.count_if("finished").alias("runs_finished"),
        F.count_if("ended").alias("runs_ended"),
        F.max("seconds").alias("max_seconds"),
    )
    medians = exact_median(stage_rows, group_keys, "seconds", "median_seconds")
    return totals.join(medians, group_keys, "left").select(
        *group_keys, "runs_finished", "runs_ended", "median_seconds", "max_seconds"
    )


def stage_count_reconciliation(stage_results: DataFrame) -> DataFrame:
    """Reconcile row counts across each run's latest validation, transform and load summaries."""
    stage_aliases = {
        "validate": "validated_cells",
        "transform": "curated_rows",
        "load": "loaded_rows",
    }
    counts = F.struct("saved_at", *ROW_COUNTS)
    latest_counts = (
        F.max(F.when(F.col("accepted") & (F.col("stage") == stage), counts)).alias(
            stage
        )
        for stage in stage_aliases
    )
    reported_counts = [
        [F.col(stage)[count_col] for stage in stage_aliases] for count_col in ROW_COUNTS
    ]
    has_mismatch = F.greatest(
        *(F.least(*values) != F.greatest(*values) for values in reported_counts)
    )
    has_missing = F.greatest(
        *(value.isNull() for values in reported_counts for value in values)
    )
    status = (
        F.when(has_mismatch, "MISMATCH")
        .when(has_missing, "INCOMPLETE")
        .otherwise("MATCH")
    )
    runs = scan_summaries(stage_results).groupBy("run_id").agg(*latest_counts)
    return runs.select(
        "run_id",
        *(
            F.col(stage)["expression_rows"].alias(name)
            for stage, name in stage_aliases.items()
        ),
        status.alias("status"),
    )
