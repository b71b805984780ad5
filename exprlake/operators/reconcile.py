"""Row-level reconciliation of the warehouse against source files, matched by digest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.numbers import coalesce_zero
from exprlake.operators.provenance import FILE_ROLES
from exprlake.operators.reshape import (
    expression_table,
    gene_dimension,
    sample_dimension,
)
from exprlake.session import checkpoint
from exprlake.skew import LookupTable, sum_by_key, adaptive_skew_join, union_by_name
from exprlake.sources.files import hash_text_files, read_file_lines
from exprlake.sources.tables import Star
from exprlake.sources.tsv import Dialect, CountMatrices, SampleSheets


def _resolve_source_urls(
    runs: DataFrame, sources: DataFrame, digest_col: str
) -> LookupTable:
    """Return the source ``url`` of each run whose ``digest_col`` matches a file's SHA-256."""
    run_digests = runs.select("run_id", F.lower(digest_col).alias("sha256"))
    return LookupTable(
        adaptive_skew_join(run_digests, sources, ["sha256"]).select("url", "run_id"),
        ["url"],
    )


def _compare_rows(
    runs: DataFrame, source_urls: LookupTable, stored: DataFrame, rebuilt: DataFrame
) -> DataFrame:
    """Compare stored and rebuilt rows, using a union and aggregation to avoid joining them."""
    columns = [name for name in stored.columns if name != "written_at"]
    sides = {"stored": stored, "source": source_urls.join(rebuilt, spread=["line_no"])}
    tagged_rows = (
        df.select(*columns, F.lit(1).alias(side)) for side, df in sides.items()
    )
    metric_exprs = {
        "source_rows": "source",
        "missing_rows": "greatest(source - stored, 0)",
        "extra_rows": "greatest(stored - source, 0)",
    }
    sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in metric_exprs.items())
    counts = (
        sum_by_key(columns, *tagged_rows)
        .groupBy("run_id")
        .agg(F.sum("stored").alias("stored"), *sums)
    )
    has_source = F.isnotnull("url")
    has_mismatch = coalesce_zero("missing_rows") + coalesce_zero("extra_rows") > 0
    status = (
        F.when(~has_source, "NO_SOURCE")
        .when(has_mismatch, "DIFFERS")
        .otherwise("MATCH")
    )
    joined = runs.join(source_urls.table, "run_id", "left").join(
        counts, "run_id", "left"
    )
    return joined.select(
        "run_id",
        F.col("url").alias("source_url"),
        coalesce_zero("stored").alias("stored_rows"),
        *(F.when(has_source, coalesce_zero(name)).alias(name) for name in metric_exprs),
        status.alias("status"),
    )


def reconcile_with_sources(
    star: Star, files: DataFrame, dialect: Dialect = Dialect()
) -> DataFrame:
    """Compare stored rows with rows rebuilt from the source file, for each run and data table.

    ``missing_rows`` are only in the source and ``extra_rows`` only in the warehouse, including
    duplicates. If several files match a run's digest, the one with the smallest URL is used.
    """
    file_hashes = hash_text_files(files).where(F.isnotnull("sha256"))
    sources = checkpoint(file_hashes.groupBy("sha256").agg(F.min("url").alias("url")))
    matrix_urls, sheet_urls = (
        _resolve_source_urls(star.runs, sources, f"{role}_sha256")
        for role in FILE_ROLES
    )
    matrices = CountMatrices.of(
        read_file_lines(matrix_urls.pick(files)), "url", dialect
    )
    sheets = SampleSheets.of(read_file_lines(sheet_urls.pick(files)), "url", dialect)
    comparisons = {
        "dim_gene": _compare_rows(
            star.runs, matrix_urls, star.genes, gene_dimension(matrices)
        ),
        "dim_sample": _compare_rows(
            star.runs, sheet_urls, star.samples, sample_dimension(sheets)
        ),
        "fact_expression": _compare_rows(
            star.runs, matrix_urls, star.facts, expression_table(matrices)
        ),
    }
    table_reports = (
        df.select("run_id", F.lit(name).alias("table_name"), *df.columns[1:])
        for name, df in comparisons.items()
    )
    return union_by_name(*table_reports)
