"""Ingest: verify each run's two source files and publish them to the raw layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import is_pass
from exprlake.functions.times import now_literal
from exprlake.operators.provenance import (
    build_manifests,
    hash_requested_files,
    verify_deliveries,
)
from exprlake.session import checkpoint
from exprlake.sinks.files import copy_files, write_text_files
from exprlake.skew import LookupTable
from exprlake.sources.raw import COUNTS_FILE, MANIFEST_FILE, SAMPLES_FILE, raw_path


def verify_requests(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return each distinct request with its status and checksums, reading each file once."""
    return checkpoint(
        verify_deliveries(requests, hash_requested_files(requests, files))
    )


def _build_copy_spec(role: str, file_name: str, is_compressed: bool) -> Column:
    return F.struct(
        raw_path(file_name).alias("name"),
        F.col(f"{role}_url").alias("url"),
        F.lit(is_compressed).alias("packed"),
        F.col(f"{role}_sha256").alias("sha256"),
    )


def publish_raw(deliveries: DataFrame, files: DataFrame, folder: str) -> None:
    """Write each valid delivery's matrix and sample sheet to its own folder, then its manifest."""
    copy_specs = F.array(
        _build_copy_spec("counts", COUNTS_FILE, True),
        _build_copy_spec("samples", SAMPLES_FILE, False),
    )
    files_to_copy = deliveries.where(is_pass()).select(F.inline(copy_specs))
    copy_files(LookupTable(files_to_copy, ["url"]).join(files), folder)

    manifests = build_manifests(deliveries, now_literal())
    write_text_files(
        manifests.withColumnRenamed("body", "line"), MANIFEST_FILE, [], folder
    )


def ingest(requests: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Publish valid deliveries to the raw ``folder`` and return the status of every request."""
    deliveries = verify_requests(requests, files)
    publish_raw(deliveries, files, folder)
    return deliveries.select(
        "run_id",
        "dataset",
        "pipeline_version",
        "status",
        "compressed_bytes",
        "compressed_sha256",
        "counts_bytes",
        "counts_sha256",
        "samples_bytes",
        "samples_sha256",
    )
