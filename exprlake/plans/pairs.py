"""Validate and curate count matrices and sample sheets directly from files, skipping ingestion."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import is_pass
from exprlake.functions.numbers import exact_sum
from exprlake.operators.provenance import FILE_ROLES, requested_files
from exprlake.plans.curate import write_curated
from exprlake.plans.validate import Settings, read_headers, validate
from exprlake.session import checkpoint
from exprlake.skew import LookupTable
from exprlake.sources.files import hash_text_files, read_file_lines
from exprlake.sources.tsv import CountMatrices, SampleSheets


@dataclass(frozen=True)
class FilePairs:
    """The count matrix and sample sheet for each run.

    ``runs`` holds each file's SHA-256 and a ``readable`` flag, true if both files can be read.
    """

    runs: DataFrame
    matrices: CountMatrices
    sheets: SampleSheets
    settings: Settings

    @classmethod
    def open(
        cls, requests: DataFrame, files: DataFrame, settings: Settings = Settings()
    ) -> Self:
        """Read each ``counts_url`` and ``samples_url``, detecting gzip from the file content."""
        url_lookup = LookupTable(requested_files(requests).distinct(), ["url"])
        matched_files = url_lookup.pick(files)
        detect_compression = F.lit(None).cast("boolean")
        file_hashes = url_lookup.table.join(
            hash_text_files(matched_files, detect_compression), "url", "left"
        )
        runs = file_hashes.groupBy("run_id").agg(
            (F.count("sha256") == len(FILE_ROLES)).alias("readable"),
            *(
                F.expr(f"max(if(role = '{role}', sha256, NULL)) AS {role}_sha256")
                for role in FILE_ROLES
            ),
        )
        lines = url_lookup.join(
            read_file_lines(matched_files, detect_compression), spread=["line_no"]
        )
        lines_by_role = (
            lines.where(F.col("role") == role).drop("url", "role")
            for role in FILE_ROLES
        )
        return cls(
            checkpoint(runs), *read_headers(*lines_by_role, settings.dialect), settings
        )

    def validate(self, folder: str) -> DataFrame:
        """Save and return each pair's result: PASS, INVALID or UNREADABLE, with a ``message``."""
        results = validate(
            self.matrices, self.sheets, folder, self.settings.null_limit, self.runs
        )
        is_readable = F.col("readable")
        status = (
            F.when(~is_readable, "UNREADABLE")
            .when(is_pass(), "PASS")
            .otherwise("INVALID")
        )
        unreadable_message = "a file is absent, does not unpack or is not UTF-8"
        return results.join(self.runs, "run_id").withColumns(
            {
                "status": status,
                "message": F.when(is_readable, F.col("message")).otherwise(
                    unreadable_message
                ),
                "failed_rule": F.when(is_readable, F.col("failed_rule")),
                "failed_library": F.when(is_readable, F.col("failed_library")),
            }
        )

    def curate(self, folder: str) -> DataFrame:
        """Curate the valid pairs and withdraw any earlier output for the rest.

        Returns each pair's status, with the output row counts if it is CURATED.
        """
        results = checkpoint(self.validate(f"{folder}/validation"))
        valid_runs = results.where(is_pass())
        null_manifests = valid_runs.select(
            "run_id", F.lit(None).cast("string").alias("body")
        )
        written = write_curated(
            self.matrices, self.sheets, null_manifests, results, folder
        )

        total_count = exact_sum("expression_value").alias("total_count")
        count_columns = ("gene_rows", "sample_rows", "expression_rows")
        run_stats = written.read("summaries").select("run_id", *count_columns)
        run_stats = run_stats.join(
            written.read("expression").groupBy("run_id").agg(total_count), "run_id"
        )
        run_stats = run_stats.join(self.runs.drop("readable"), "run_id")
        status = F.when(is_pass(), "CURATED").otherwise(F.col("status")).alias("status")
        outcomes = results.select(
            "run_id", status, "failed_rule", "failed_library", "message"
        )
        return outcomes.join(run_stats, "run_id", "left")
