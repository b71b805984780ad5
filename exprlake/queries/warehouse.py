"""Queries that load, validate, profile and export the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.operators import (
    constraints,
    history,
    profiling,
    quality,
    summaries,
    user_sql,
)
from exprlake.plans import gate, load, publish, records
from exprlake.queries.inputs import (
    read_facts,
    read_genes,
    read_runs,
    read_samples,
    read_star,
)
from exprlake.session import new_scratch_dir
from exprlake.sources.tables import Star, read_table

GATE_SCRIPTS = [
    "library_depth.sql",
    "plausible_sizes.sql",
    "replicates.sql",
    "runs_have_facts.sql",
]

# Duplicate dimension rows would fan out the join, so they are pre-aggregated into counts that
# weight each fact. Genes are joined last, so that each gene's facts are aggregated in one task.
EXPRESSION_BY_DATASET_AND_GROUP = """
WITH long_genes AS (
    SELECT run_id, gene_id, gene_length, count(*) AS copies
    FROM dim_gene WHERE gene_length >= :min_length GROUP BY ALL
), samples AS (
    SELECT run_id, sample_id, dataset, group_name, count(*) AS copies
    FROM dim_sample JOIN dim_run USING (run_id) GROUP BY ALL
), matches AS (
    SELECT dataset, group_name, gene_id, expression_value, g.copies * s.copies AS copies
    FROM fact_expression
    JOIN samples s USING (run_id, sample_id)
    JOIN long_genes g USING (run_id, gene_id)
)
SELECT dataset, group_name, sum(copies) AS fact_rows, count(DISTINCT gene_id) AS genes,
       sum(copies * expression_value) AS total_count,
       total_count / sum(copies) FILTER (WHERE expression_value IS NOT NULL) AS mean_count
FROM matches
GROUP BY dataset, group_name
"""


def _split_into_batches(star: Star, batches: int = 2) -> list[Star]:
    """Split the star schema into batches by hash of ``run_id`` to simulate incremental loads."""
    return [
        star.where(F.pmod(F.hash("run_id"), batches) == index)
        for index in range(batches)
    ]


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load each run atomically, rejecting runs that violate key or not-null constraints."""
    return load.load(read_star(spark, folder), new_scratch_dir(spark, "warehouse"))


def refresh_current_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs incrementally, keeping only the latest valid run for each dataset."""
    warehouse_dir = new_scratch_dir(spark, "warehouse")
    for batch in _split_into_batches(read_star(spark, folder)):
        load.refresh_current(batch, warehouse_dir)
    return summaries.run_contents(load.read_warehouse(spark, warehouse_dir)).select(
        "dataset",
        "run_id",
        "loaded_at",
        "gene_rows",
        "sample_rows",
        "fact_rows",
        "total_count",
    )


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Return checked and failed record counts per run for each of the eight quality checks."""
    return quality.run_quality_checks(read_star(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Save each run's quality result and list its failed checks."""
    return gate.gate(read_star(spark, folder), new_scratch_dir(spark, "quality"))


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Markdown report for each run that passes the quality gate."""
    star = read_star(spark, folder)
    output_dir = new_scratch_dir(spark, "reports")
    gate.gate(star, f"{output_dir}/quality")
    quality_results = gate.read_quality_results(spark, f"{output_dir}/quality")
    report_lines = publish.write_reports(star, quality_results, f"{output_dir}/reports")
    return summaries.numbered_report_lines(report_lines)


def sql_gated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Validate runs with the built-in checks and four SQL scripts; report on those that pass."""
    script_names = spark.tvf.explode(F.lit(GATE_SCRIPTS)).toDF("script_name")
    scripts = script_names.join(
        read_table(spark, folder, "check_scripts"), "script_name", "left"
    )
    results = publish.gate_and_report(
        read_star(spark, folder), scripts, new_scratch_dir(spark, "gated")
    )
    return results.drop("failed_checks")


def run_sql_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run user-defined SQL checks read-only, save their output and return each script's status."""
    star = read_star(spark, folder)
    scripts = read_table(spark, folder, "check_scripts")
    return gate.run_sql_checks(star, scripts, new_scratch_dir(spark, "checks")).drop(
        "error"
    )


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate expression of genes of 1,000+ bases by dataset and group, using ad hoc SQL."""
    star = read_star(spark, folder)
    return user_sql.warehouse_sql(
        star, EXPRESSION_BY_DATASET_AND_GROUP, {"min_length": 1000}
    )


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return rows that violate not-null constraints, with the names of their null columns."""
    return constraints.not_null_violations(read_star(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate primary keys, flagging those whose rows have conflicting values."""
    return constraints.primary_key_violations(read_star(spark, folder))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return orphan fact rows that reference a missing run, gene or sample."""
    return constraints.foreign_key_violations(read_star(spark, folder))


def missing_expression_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (gene, sample) pairs in each run that have no fact row."""
    genes = read_genes(spark, folder)
    samples = read_samples(spark, folder)
    return constraints.find_missing_cells(genes, samples, read_facts(spark, folder))


def warehouse_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count genes, samples and expression rows per run, with a grand total."""
    return summaries.warehouse_counts(read_star(spark, folder))


def sample_group_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count samples per run and biological group."""
    return summaries.sample_group_counts(read_samples(spark, folder))


def run_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's latest run, with its pipeline version and source checksums."""
    return summaries.latest_runs(read_runs(spark, folder))


def export_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Export each valid run as a wide TSV matrix with its sample sheet."""
    return publish.export_matrices(
        read_star(spark, folder), new_scratch_dir(spark, "export")
    )


def run_expression_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the counts added, removed or changed between consecutive runs of each dataset."""
    runs = read_runs(spark, folder)
    facts = read_facts(spark, folder)
    return history.expression_changes(runs, facts)


def sample_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the SCD Type 2 history of each sample's labels across sample sheet corrections."""
    runs = read_runs(spark, folder)
    samples = read_samples(spark, folder)
    return records.write_label_history(runs, samples, new_scratch_dir(spark, "labels"))


def merge_gene_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all runs' genes into one catalog in batches, keeping each gene's latest length."""
    catalog_dir = new_scratch_dir(spark, "catalog")
    for batch in _split_into_batches(read_star(spark, folder)):
        records.merge_gene_catalog(batch.runs, batch.genes, catalog_dir)
    return records.read_gene_catalog(spark, catalog_dir)


def run_lineage_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group runs into lineage families: connected components linked by shared source files."""
    return history.lineage_families(read_runs(spark, folder))


def approx_warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of runs, genes, samples and fact keys, per month and overall."""
    return profiling.warehouse_profile(read_facts(spark, folder))


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles of each gene's counts across the warehouse."""
    return profiling.count_quantiles(read_facts(spark, folder))


def spot_check_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Randomly sample twenty counts per run for manual verification against the source."""
    return profiling.spot_check_sample(read_facts(spark, folder))
