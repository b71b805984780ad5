"""Row counts, sample groups, provenance and the run report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import is_pass
from exprlake.functions.numbers import exact_sum, coalesce_zero
from exprlake.functions.times import format_utc
from exprlake.skew import (
    LookupTable,
    sum_by_key,
    first_per_group,
    union_by_name,
    with_row_number,
)
from exprlake.sources.documents import ROW_COUNTS
from exprlake.sources.tables import RUN_KEY, Star

REPORT_ORDER = ("place", "group_name")

# Report lines before and after the sample group rows, as (format string, *SQL expressions).
_REPORT_HEADER = (
    ("# Pipeline run report",),
    ("",),
    ("## Run",),
    ("",),
    ("- Run ID: `%s`", "run_id"),
    ("- Dataset: `%s`", "dataset"),
    ("- Pipeline version: `%s`", "pipeline_version"),
    ("- Loaded at: `%s`", "loaded_at"),
    ("- Count matrix SHA-256: `%s`", "counts_sha256"),
    ("- Metadata SHA-256: `%s`", "samples_sha256"),
    ("",),
    ("## Warehouse",),
    ("",),
    ("- Genes: **%s**", "format_number(genes, 0)"),
    ("- Samples: **%s**", "format_number(samples, 0)"),
    ("- Expression rows: **%s**", "format_number(expression_rows, 0)"),
    ("",),
    ("## Sample groups",),
    ("",),
    ("| Group | Samples |",),
    ("| --- | ---: |",),
)
_REPORT_FOOTER = (
    ("",),
    ("## Data quality",),
    ("",),
    ("- Checks run: **%s**", "check_count"),
    ("- Failed checks: **%s**", "failed_count"),
    ("- Status: **%s**", "status"),
)


def run_counts(star: Star) -> DataFrame:
    """Count ``genes``, ``samples`` and ``expression_rows`` for each run found in any table."""
    tables = {
        "genes": star.genes,
        "samples": star.samples,
        "expression_rows": star.facts,
    }
    indicator_dfs = (
        table.select("run_id", F.lit(1).alias(name)) for name, table in tables.items()
    )
    return sum_by_key(RUN_KEY, star.runs.select("run_id"), *indicator_dfs)


def warehouse_counts(star: Star) -> DataFrame:
    """Return :func:`run_counts` plus a grand total row with a null ``run_id``."""
    counts = run_counts(star)
    return union_by_name(counts, sum_by_key([], counts.drop("run_id")))


def run_sizes(star: Star) -> DataFrame:
    """Return :func:`run_counts` plus each run's ``total_count`` over all facts and ``group_count``."""
    group_counts = star.samples.groupBy("run_id", "group_name").agg(
        F.count("*").alias("samples")
    )
    combined_df = union_by_name(
        star.runs.select("run_id"),
        star.genes.selectExpr("run_id", "1 AS genes"),
        group_counts.drop("group_name"),
        star.facts.selectExpr("run_id", "1 AS facts", "expression_value AS value"),
    )
    return combined_df.groupBy("run_id").agg(
        F.count("genes").alias("genes"),
        coalesce_zero(F.sum("samples")).alias("samples"),
        F.count("facts").alias("expression_rows"),
        F.when(F.count("facts") == 0, 0)
        .otherwise(exact_sum("value"))
        .alias("total_count"),
        F.count("samples").alias("group_count"),
    )


def run_contents(star: Star) -> DataFrame:
    """Join each ``dim_run`` row to the run's row counts and total expression count."""
    return star.runs.join(run_sizes(star), "run_id").select(
        *star.runs.columns,
        F.col("genes").alias("gene_rows"),
        F.col("samples").alias("sample_rows"),
        F.col("expression_rows").alias("fact_rows"),
        "total_count",
    )


def sample_group_counts(samples: DataFrame) -> DataFrame:
    """Count the sample rows in each biological group of each run."""
    return samples.groupBy("run_id", "group_name").agg(
        F.count("*").alias("sample_count")
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return each dataset's most recently loaded run, breaking ties by smallest run id."""
    latest = first_per_group(runs, ["dataset"], [F.desc("loaded_at"), "run_id"])
    return latest.select(
        "dataset", *(name for name in runs.columns if name != "dataset")
    )


def _format_report_line(template: str, *exprs: str) -> Column:
    return F.format_string(
        template, *(F.expr(f"ifnull(string({expr}), 'None')") for expr in exprs)
    )


def report_lines(
    runs: DataFrame, counts: DataFrame, samples: DataFrame, quality_results: DataFrame
) -> DataFrame:
    """Build the Markdown report for each run that passed the quality gate.

    ``counts`` is the output of :func:`run_counts`. Returns one row per ``line``; sort by
    ``REPORT_ORDER`` to order the lines within a run.
    """
    quality_columns = ("check_count", "failed_count", "status")
    passed_df = quality_results.where(is_pass()).select("run_id", *quality_columns)
    combined_df = union_by_name(runs, passed_df, counts.select("run_id", *ROW_COUNTS))
    runs = combined_df.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )
    runs = runs.where(F.isnotnull("status") & F.isnotnull("loaded_at"))
    runs = LookupTable(runs.withColumn("loaded_at", format_utc("loaded_at")), RUN_KEY)

    group_lines = runs.pick(sample_group_counts(samples), "group_name").select(
        "run_id",
        F.lit(len(_REPORT_HEADER)).alias("place"),
        "group_name",
        _format_report_line("| %s | %s |", "group_name", "sample_count").alias("line"),
    )
    templates = [
        *enumerate(_REPORT_HEADER),
        *enumerate(_REPORT_FOOTER, start=len(_REPORT_HEADER) + 1),
    ]
    line_structs = (
        F.struct(F.lit(i).alias("place"), _format_report_line(*x).alias("line"))
        for i, x in templates
    )
    return union_by_name(
        runs.table.select("run_id", F.inline(F.array(*line_structs))), group_lines
    )


def numbered_report_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines of each report with a 1-based ``line_no``."""
    numbered = with_row_number(lines.where("line != ''"), RUN_KEY, REPORT_ORDER)
    return numbered.select(
        "run_id", F.col("position").cast("int").alias("line_no"), "line"
    )


def report_texts(lines: DataFrame) -> DataFrame:
    """Concatenate each run's non-blank lines into a single ``report`` string."""
    sorted_lines = F.sort_array(F.collect_list(F.struct(*REPORT_ORDER, "line")))["line"]
    report = F.array_join(sorted_lines, "\n").alias("report")
    return lines.where("line != ''").groupBy("run_id").agg(report)
