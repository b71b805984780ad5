"""Validate: check raw runs and save a summary for each one that passes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import is_pass
from exprlake.functions.times import now_iso_string
from exprlake.operators.provenance import raw_digests
from exprlake.operators.raw_checks import bad_fields, unmatched_samples
from exprlake.operators.validation import validate_runs
from exprlake.session import checkpoint, run_concurrently, write_with_metrics
from exprlake.sinks.table_set import TableSpec, TableSet
from exprlake.skew import LookupTable
from exprlake.sources.documents import SUMMARY_SCHEMAS
from exprlake.sources.tables import RUN_KEY
from exprlake.sources.tsv import Dialect, CountMatrices, SampleSheets, TsvFiles

VALIDATION_TABLES = {
    "verdicts": TableSpec(
        "run_id string, status string, failed_rule int, failed_library string, message string",
        RUN_KEY,
    ),
    "summaries": TableSpec(SUMMARY_SCHEMAS["validate"], RUN_KEY, "verdicts", "json"),
    "unmatched_samples": TableSpec(
        "run_id string, sample_id string, library_columns long, sheet_rows long, problem string",
        RUN_KEY,
        "verdicts",
    ),
}

QUARANTINE_TABLES = {
    "runs": TableSpec("run_id string", RUN_KEY),
    "bad_fields": TableSpec(
        "run_id string, line_no long, position int, column_name string, raw_value string, "
        "reason string",
        RUN_KEY,
        "runs",
    ),
}


@dataclass(frozen=True)
class Settings:
    """Validation settings.

    ``null_limit`` is the maximum fraction of required sample sheet fields that may be missing.
    """

    null_limit: float = 0.0
    dialect: Dialect = Dialect()


def read_headers(
    matrix_lines: DataFrame, sheet_lines: DataFrame, dialect: Dialect = Dialect()
) -> tuple[CountMatrices, SampleSheets]:
    """Return the count matrices and sample sheets, reading their headers concurrently."""

    def read(file_type: type[TsvFiles]) -> TsvFiles:
        return file_type.of(
            matrix_lines if file_type is CountMatrices else sheet_lines, dialect=dialect
        )

    return tuple(
        run_concurrently(matrix_lines.sparkSession, read, (CountMatrices, SampleSheets))
    )


def validate(
    matrices: CountMatrices,
    sheets: SampleSheets,
    folder: str,
    null_limit: float = 0.0,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Save and return each run's validation result. Failures include the rule and a ``message``.

    Also saves a JSON summary for each passing run and lists every unmatched sample ID. Pass
    ``runs`` to include runs whose files may both be empty. If it has ``counts_sha256`` and
    ``samples_sha256`` columns, the files are not rehashed.
    """
    results = validate_runs(matrices, sheets, null_limit, runs)
    results, metrics = write_with_metrics(
        checkpoint, results, failures=F.count_if(~is_pass())
    )
    summaries = results.where(is_pass())
    if "counts_sha256" not in results.columns:
        valid_runs = LookupTable(summaries.select("run_id"), RUN_KEY)
        digests = raw_digests(
            *(valid_runs.pick(files.lines, "line_no") for files in (matrices, sheets))
        )
        summaries = summaries.join(digests, "run_id")
    tables = {
        "verdicts": results,
        "summaries": summaries.withColumn("checked_at", now_iso_string()),
    }
    if metrics["failures"]:
        tables["unmatched_samples"] = unmatched_samples(matrices, sheets)
    TableSet(results.sparkSession, folder, VALIDATION_TABLES).publish(**tables)
    return results.drop("metadata_null_fraction", "counts_sha256", "samples_sha256")


def quarantine_bad_fields(matrices: CountMatrices, folder: str) -> DataFrame:
    """Save and return all invalid matrix fields. Rescanning a run overwrites its entries."""
    runs = matrices.files.select("run_id")
    quarantine = TableSet(runs.sparkSession, folder, QUARANTINE_TABLES)
    return quarantine.publish(runs=runs, bad_fields=bad_fields(matrices)).read(
        "bad_fields"
    )
