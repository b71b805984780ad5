"""Curate stage: write validated runs as typed gene, sample and expression datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.json_text import is_json_object
from exprlake.functions.labels import pass_if, is_pass
from exprlake.functions.numbers import exact_sum
from exprlake.functions.times import now_literal, now_iso_string
from exprlake.operators.provenance import build_run_records
from exprlake.operators.reshape import (
    expression_table,
    gene_dimension,
    sample_dimension,
)
from exprlake.operators.summaries import run_counts
from exprlake.operators.validation import validate_runs
from exprlake.plans.validate import Settings, read_headers
from exprlake.session import checkpoint
from exprlake.sinks.table_set import Batch, TableSpec, TableSet
from exprlake.skew import LookupTable, salted_join
from exprlake.sources.documents import SUMMARY_SCHEMAS
from exprlake.sources.raw import RawLayer
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY, SCHEMAS, Star
from exprlake.sources.tsv import CountMatrices, SampleSheets

# "runs" lists every processed run, so a run that has become invalid has its earlier rows removed.
CURATED = {
    "runs": TableSpec("run_id string", RUN_KEY),
    "manifests": TableSpec(SCHEMAS["manifests"], RUN_KEY, "runs"),
    "genes": TableSpec(SCHEMAS["dim_gene"], RUN_KEY, "runs"),
    "samples": TableSpec(SCHEMAS["dim_sample"], RUN_KEY, "runs"),
    "expression": TableSpec(
        "run_id string, gene_id long, sample_id string, library_name string, expression_value long",
        RUN_KEY,
        "runs",
    ),
    "summaries": TableSpec(SUMMARY_SCHEMAS["transform"], RUN_KEY, "runs", "json"),
}

_DATASETS = ("manifests", "genes", "samples", "expression")


def write_curated(
    matrices: CountMatrices,
    sheets: SampleSheets,
    manifests: DataFrame,
    processed_runs: DataFrame,
    folder: str,
) -> Batch:
    """Overwrite the output of ``processed_runs``, writing data only for the valid runs in ``manifests``."""
    matrices = matrices.only(manifests)
    sheets = sheets.only(manifests)
    batch = TableSet(manifests.sparkSession, folder, CURATED).begin()
    # Sort the input lines rather than the fact rows, which take tens of times more memory.
    batch.write(
        presorted=["expression"],
        expression=expression_table(matrices.file_by_file()),
        genes=gene_dimension(matrices),
        samples=sample_dimension(sheets),
        manifests=manifests,
        runs=processed_runs,
    )
    counts = run_counts(Star(*map(batch.read, _DATASETS)))
    counts = counts.withColumnsRenamed({"genes": "gene_rows", "samples": "sample_rows"})
    batch.write(
        summaries=counts.withColumns(
            {"status": F.lit("PASS"), "transformed_at": now_iso_string()}
        )
    )
    batch.commit()
    return batch


def withdraw_curated(runs: DataFrame, folder: str) -> None:
    """Delete any rows of the given runs from the curated tables."""
    curated = TableSet(runs.sparkSession, folder, CURATED)
    existing_runs = LookupTable(
        curated.read("manifests", among=LookupTable(runs, RUN_KEY)).select("run_id"),
        RUN_KEY,
    )
    if not existing_runs.is_empty:
        curated.publish(runs=existing_runs.table)


def curate(
    raw: RawLayer, folder: str, config: Settings = Settings()
) -> tuple[DataFrame, Batch]:
    """Curate the valid runs that have a readable manifest, and remove any rows of rejected runs.

    Returns each run's ``status``, with a ``message`` if it was rejected, and the written batch.
    """
    matrices, sheets = read_headers(raw.matrix_lines, raw.sheet_lines, config.dialect)
    results = validate_runs(matrices, sheets, config.null_limit, raw.manifests)
    manifest_error = F.when(
        ~is_json_object("body"), "the manifest is absent or not a JSON object"
    )
    results = results.join(raw.manifests, "run_id", "left").select(
        "run_id", "body", F.coalesce(manifest_error, "message").alias("message")
    )
    results = checkpoint(results.withColumn("status", pass_if(F.isnull("message"))))
    batch = write_curated(matrices, sheets, results.where(is_pass()), results, folder)
    return results.select("run_id", "status", "message"), batch


def sample_totals(batch: Batch) -> DataFrame:
    """Return one row per sample in a curated batch, with its total count and its run's row counts."""
    samples = batch.read("samples")
    by_library = batch.read("expression").groupBy(*SAMPLE_KEY, "library_name")
    totals = by_library.agg(exact_sum("expression_value").alias("total_count"))
    counts = batch.read("summaries").select(
        "run_id", "gene_rows", "sample_rows", "expression_rows"
    )
    return salted_join(
        samples.join(totals, list(SAMPLE_KEY)), counts, RUN_KEY, ["sample_id"]
    )


def read_curated(
    spark: SparkSession,
    folder: str,
    runs: LookupTable | None = None,
    exactly: bool = True,
) -> Star:
    """Read curated runs as a star schema, with run records from the manifests and timestamped facts."""
    manifests, genes, samples, expression, summaries = TableSet(
        spark, folder, CURATED
    ).read_together(*_DATASETS, "summaries", among=runs, exactly=exactly)
    load_timestamp = now_literal()
    facts = expression.withColumn("written_at", load_timestamp)
    return Star(
        build_run_records(manifests, load_timestamp), genes, samples, facts, summaries
    )
