"""The eight warehouse data quality checks, evaluated per run."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import any_null, pass_if
from exprlake.operators.fact_tallies import compute_fact_metrics
from exprlake.skew import sum_by_key
from exprlake.sources.tables import RUN_KEY, Star

# Check name -> (records checked, records failed), as SQL expressions over a run's metrics.
CHECKS = {
    "gene_id_not_null": ("gene_rows", "null_gene_ids"),
    "gene_length_positive": ("gene_rows", "non_positive_lengths"),
    "sample_metadata_complete": ("sample_rows", "incomplete_samples"),
    "expression_non_negative": ("fact_rows", "negative_facts"),
    "expression_key_unique": ("fact_rows", "fact_rows - distinct_keys"),
    "gene_relationship_valid": ("gene_links", "gene_orphans"),
    "sample_relationship_valid": ("sample_links", "sample_orphans"),
    "expression_matrix_complete": (
        "1",
        "NOT fact_rows <=> try_multiply(gene_rows, sample_rows)",
    ),
}


def build_check_results(checks: Mapping[str, tuple[str, str]]) -> Column:
    """Build an array of check results, sorted by name, from (checked, failed) SQL expressions."""
    results = (
        F.expr(f"""struct(
                '{name}' AS check_name,
                bigint({checked}) AS records_checked,
                bigint({failed}) AS records_failed,
                if(bigint({failed}) = 0, 'PASS', 'FAIL') AS status)""")
        for name, (checked, failed) in sorted(checks.items())
    )
    return F.array(*results)


def run_tallies(star: Star) -> DataFrame:
    """Compute the per-run metrics used by the quality checks and load constraints.

    Full rows are scanned once, and facts are aggregated together with their dimension rows to
    avoid a join.
    """
    has_nulls = any_null(star.runs.columns).cast("long")
    run_metrics = star.runs.select(
        *RUN_KEY, F.lit(1).alias("run_rows"), has_nulls.alias("null_rows")
    )
    return sum_by_key(RUN_KEY, run_metrics, compute_fact_metrics(star))


def run_quality_checks(star: Star) -> DataFrame:
    """Return records checked, records failed and status for each of the eight checks per run."""
    return run_tallies(star).select("run_id", F.inline(build_check_results(CHECKS)))


def passes_all_checks() -> Column:
    """Return a predicate that is true when a run's metrics pass all eight checks."""
    return F.expr(
        " AND ".join(f"bigint({failed}) = 0" for _, failed in CHECKS.values())
    )


def evaluate_quality_gate(metrics: DataFrame) -> DataFrame:
    """Return each run's failed check count and names, overall ``status`` and full ``checks``."""
    failed_names = F.filter("checks", lambda check: check["status"] != "PASS")[
        "check_name"
    ]
    return (
        metrics.select("run_id", build_check_results(CHECKS).alias("checks"))
        .withColumn("failing", failed_names)
        .select(
            "run_id",
            F.size("checks").cast("long").alias("check_count"),
            F.size("failing").cast("long").alias("failed_count"),
            F.array_join("failing", ",").alias("failed_checks"),
            pass_if(F.size("failing") == 0).alias("status"),
            "checks",
        )
    )
