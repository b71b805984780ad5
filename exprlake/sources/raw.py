"""Readers for the raw layer: each run's decompressed count matrix, sample sheet and manifest.

Matrices and sheets are content-addressed by digest, so a new delivery never overwrites the source
files of a loaded run. The manifest references the current versions.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.labels import run_file_path
from exprlake.session import checkpoint
from exprlake.skew import LookupTable
from exprlake.sources.documents import scan_manifests
from exprlake.sources.files import (
    read_file_bodies,
    read_file_lines,
    list_files,
    repartition_files,
)
from exprlake.sources.tables import read_table
from exprlake.storage import qualify_path

COUNTS_FILE = "counts.txt"
SAMPLES_FILE = "samples.txt"
MANIFEST_FILE = "manifest.json"

_DIGEST_COLUMNS = {COUNTS_FILE: "counts_sha256", SAMPLES_FILE: "samples_sha256"}


def raw_path(file_name: str) -> Column:
    """Return the path of one of a run's three files, relative to the raw folder."""
    return run_file_path(file_name, _DIGEST_COLUMNS.get(file_name))


def run_id_from_url() -> Column:
    """Extract the ``run_id`` from a raw file's ``url``."""
    encoded_run_id = F.regexp_extract(
        "url", r"/run_id=([^/]*)(?:/sha256=[^/]*)?/[^/]*\z", 1
    )
    return F.url_decode(encoded_run_id).alias("run_id")


def list_published_runs(spark: SparkSession, folder: str) -> DataFrame:
    """List the runs in a raw folder with their digests, using the manifests (written last)."""
    files = list_files(spark, folder).where(F.col("url").endswith(f"/{MANIFEST_FILE}"))
    manifests = scan_manifests(
        read_file_bodies(files).select(run_id_from_url(), "body")
    )
    return checkpoint(manifests.select("run_id", *_DIGEST_COLUMNS.values()))


def list_published_files(folder: str, runs: DataFrame, *file_names: str) -> DataFrame:
    """List each run's named files in the landed-file schema. ``runs`` must include the digests."""
    root = F.lit(f"{qualify_path(runs.sparkSession, folder)}/")
    paths = F.array_compact(
        F.array(*(F.concat(root, raw_path(name)) for name in file_names))
    )
    urls = repartition_files(runs.select(F.explode(paths).alias("url")))
    return urls.selectExpr(
        "url", "timestamp(NULL) AS landed_at", "binary(NULL) AS content"
    )


@dataclass(frozen=True)
class RawLayer:
    """Raw files as DataFrames: numbered matrix and sample sheet lines, and manifest bodies."""

    matrix_lines: DataFrame
    sheet_lines: DataFrame
    manifests: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read each raw table from ``folder/<table_name>.parquet``."""
        table_names = ("matrix_lines", "sheet_lines", "manifests")
        return cls(*(read_table(spark, folder, name) for name in table_names))

    @classmethod
    def read_files(cls, folder: str, runs: DataFrame) -> Self:
        """Read the files published by ingestion for ``runs``, which must include the digests."""
        lines = read_file_lines(
            list_published_files(folder, runs, COUNTS_FILE, SAMPLES_FILE)
        )
        line_dfs = (
            lines.where(F.col("url").endswith(name)).select(
                run_id_from_url(), "line_no", "line"
            )
            for name in (COUNTS_FILE, SAMPLES_FILE)
        )
        manifests = read_file_bodies(list_published_files(folder, runs, MANIFEST_FILE))
        return cls(*line_dfs, manifests.select(run_id_from_url(), "body"))

    def only(self, runs: DataFrame) -> Self:
        """Filter all raw tables to the given runs."""
        run_lookup = LookupTable(runs.select("run_id"), ["run_id"])
        return type(self)(
            run_lookup.pick(self.matrix_lines, "line_no"),
            run_lookup.pick(self.sheet_lines, "line_no"),
            run_lookup.pick(self.manifests),
        )
