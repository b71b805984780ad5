"""Queries over the raw layer: count matrix lines, sample sheet lines and manifests."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from exprlake.operators import provenance, raw_checks, reshape, validation
from exprlake.plans.curate import curate, sample_totals
from exprlake.plans.validate import quarantine_bad_fields, read_headers, validate
from exprlake.plans.workflow import Lake
from exprlake.session import new_scratch_dir
from exprlake.sources.documents import scan_manifests
from exprlake.sources.raw import RawLayer
from exprlake.sources.tables import read_table
from exprlake.sources.tsv import CountMatrices, SampleSheets


def _read_matrices(spark: SparkSession, folder: str) -> CountMatrices:
    return CountMatrices.of(read_table(spark, folder, "matrix_lines"))


def _read_sheets(spark: SparkSession, folder: str) -> SampleSheets:
    return SampleSheets.of(read_table(spark, folder, "sheet_lines"))


def _read_matrices_and_sheets(
    spark: SparkSession, folder: str
) -> tuple[CountMatrices, SampleSheets]:
    raw = RawLayer.read(spark, folder)
    return read_headers(raw.matrix_lines, raw.sheet_lines)


def validate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's first failed rule or its record counts; save a summary for passing runs."""
    return validate(
        *_read_matrices_and_sheets(spark, folder), new_scratch_dir(spark, "validation")
    ).drop("message")


def validation_rule_results(spark: SparkSession, folder: str) -> DataFrame:
    """Count violations of every validation rule per run, without stopping at the first failure."""
    return validation.evaluate_rules(*_read_matrices_and_sheets(spark, folder))


def curate_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the valid runs as typed datasets and read back per-sample totals."""
    _, curated = curate(RawLayer.read(spark, folder), new_scratch_dir(spark, "curated"))
    return sample_totals(curated)


def resume_stopped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: interrupt a load before it publishes, rerun it and return the loaded runs."""

    def interrupt_load() -> None:
        raise InterruptedError("stopped before publishing")

    raw = RawLayer.read(spark, folder)
    lake_dir = new_scratch_dir(spark, "lake")
    with suppress(InterruptedError):
        Lake(spark, lake_dir, before_publish=interrupt_load).load_raw(raw)
    return Lake(spark, lake_dir).load_raw(raw)


def scan_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each matrix row into string fields, with nulls for missing values."""
    return _read_matrices(spark, folder).wide()


def scan_sample_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the required fields from each sample sheet row by column name."""
    return _read_sheets(spark, folder).records()


def scan_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each manifest into one record."""
    return scan_manifests(read_table(spark, folder, "manifests"))


def library_sample_id(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the sample id of each library and flag id collisions."""
    return raw_checks.library_collisions(_read_matrices(spark, folder))


def gene_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed gene id and length of each matrix row."""
    return reshape.gene_dimension(_read_matrices(spark, folder))


def sample_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample sheet row with cleaned labels and its biological group."""
    return reshape.sample_dimension(_read_sheets(spark, folder))


def expression_table(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the matrices to long format, with one typed fact row per gene and library."""
    return reshape.expression_table(_read_matrices(spark, folder))


def raw_structure_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each run for invalid headers, empty files and mismatched field counts."""
    return raw_checks.structure_checks(*_read_matrices_and_sheets(spark, folder))


def raw_gene_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each matrix for missing or duplicate gene ids and missing or non-positive lengths."""
    return raw_checks.gene_checks(_read_matrices(spark, folder))


def sample_sets_match(spark: SparkSession, folder: str) -> DataFrame:
    """Find sample ids that are unmatched between a matrix and its sheet, or duplicated in either."""
    return raw_checks.unmatched_samples(*_read_matrices_and_sheets(spark, folder))


def library_count_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check each library for missing, negative and non-integer counts."""
    return raw_checks.library_count_checks(_read_matrices(spark, folder))


def metadata_null_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Check the null fraction of each sheet's required fields against a threshold of zero."""
    return raw_checks.metadata_null_fraction(_read_sheets(spark, folder))


def quarantine_bad_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Write each invalid matrix field to a quarantine table with its position and failure reason."""
    return quarantine_bad_fields(
        _read_matrices(spark, folder), new_scratch_dir(spark, "quarantine")
    )


def raw_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each raw file against the SHA-256 checksum recorded in its manifest."""
    return provenance.verify_raw_integrity(RawLayer.read(spark, folder))
