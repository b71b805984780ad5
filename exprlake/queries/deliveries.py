"""Queries over source requests and their landed files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.operators import provenance, raw_checks, reconcile
from exprlake.plans.ingest import ingest, verify_requests
from exprlake.plans.pairs import FilePairs
from exprlake.plans.workflow import Lake
from exprlake.session import new_scratch_dir
from exprlake.sources.files import (
    read_file_lines,
    has_gzip_extension,
    find_unreadable_files,
)
from exprlake.sources.tables import Star, read_table
from exprlake.sources.tsv import CountMatrices


def _read_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files")


def _read_deliveries(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "source_requests"), _read_source_files(
        spark, folder
    )


def sources_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run every request through all six stages and return its outcome."""
    lake = Lake(spark, new_scratch_dir(spark, "lake"))
    return lake.run(*_read_deliveries(spark, folder)).drop("reason")


def ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Verify each request's two files and publish valid deliveries with a manifest."""
    return ingest(*_read_deliveries(spark, folder), new_scratch_dir(spark, "raw"))


def load_changed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load incrementally, skipping content that is in the warehouse and passes the quality gate."""
    lake = Lake(spark, new_scratch_dir(spark, "lake"))
    return lake.load_changed(
        *_read_deliveries(spark, folder), loaded=Star.read(spark, folder)
    )


def changed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the incremental load, returning each request's action, status and matrix size."""
    load_plan = provenance.detect_source_changes(
        verify_requests(*_read_deliveries(spark, folder)), Star.read(spark, folder)
    )
    return load_plan.select(
        "run_id", "dataset", "action", "status", "matched_run_id", "counts_bytes"
    )


def fingerprint_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, MD5 and SHA-256 of every landed file, before and after decompression."""
    return provenance.fingerprint_files(_read_source_files(spark, folder))


def verify_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expected and observed MD5 of each requested file."""
    return provenance.verify_checksums(*_read_deliveries(spark, folder))


def build_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Build each valid delivery's JSON provenance manifest, dated when its last file landed."""
    landed_at = F.greatest("counts_landed_at", "samples_landed_at")
    return provenance.build_manifests(
        verify_requests(*_read_deliveries(spark, folder)), landed_at
    )


def scan_gzip_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sum each library column in every readable gzip matrix."""
    lines = read_file_lines(
        _read_source_files(spark, folder).where(has_gzip_extension())
    )
    return raw_checks.library_totals(CountMatrices.of(lines, "url"))


def unreadable_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find landed files that scans skip because they fail to decompress or are not UTF-8."""
    return find_unreadable_files(_read_source_files(spark, folder))


def duplicate_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files with identical content under multiple URLs, regardless of compression."""
    return provenance.find_duplicate_files(_read_source_files(spark, folder))


def curate_file_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and curate each request's two files, plain or gzip, without verifying checksums."""
    pairs = FilePairs.open(*_read_deliveries(spark, folder))
    return pairs.curate(new_scratch_dir(spark, "curated")).drop("message")


def reconcile_with_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each loaded run's rows exactly match its source files."""
    return reconcile.reconcile_with_sources(
        Star.read(spark, folder), _read_source_files(spark, folder)
    )
