"""Write user-facing outputs: Markdown run reports and wide count matrices."""

from pyspark.sql import DataFrame

from exprlake.functions.labels import is_pass
from exprlake.operators.export import exportable_runs, matrix_lines, sheet_lines
from exprlake.operators.summaries import (
    REPORT_ORDER,
    report_lines,
    report_texts,
    run_counts,
)
from exprlake.plans.gate import gate
from exprlake.session import checkpoint, write_through
from exprlake.sinks.files import replace_existing_files, write_text_files
from exprlake.sources.raw import COUNTS_FILE, SAMPLES_FILE
from exprlake.sources.tables import Star
from exprlake.sources.tsv import Dialect

REPORT_FILE = "report.md"
WITHDRAWAL_NOTICE = (
    "# Report withdrawn\n\nThis run failed when it was last processed.\n"
)


def withdraw_reports(runs: DataFrame, folder: str) -> None:
    """Overwrite any existing reports for the given runs with a withdrawal notice."""
    replace_existing_files(runs, REPORT_FILE, WITHDRAWAL_NOTICE, folder)


def write_reports(star: Star, quality_results: DataFrame, folder: str) -> DataFrame:
    """Write reports for passing runs, withdraw those of failed runs, and return the lines."""
    withdraw_reports(quality_results.where(~is_pass()), folder)
    lines = checkpoint(
        report_lines(star.runs, run_counts(star), star.samples, quality_results)
    )
    write_text_files(lines, REPORT_FILE, REPORT_ORDER, folder)
    return lines


def gate_and_report(star: Star, scripts: DataFrame | None, folder: str) -> DataFrame:
    """Run the quality gate on all runs and write reports for those that pass.

    Results go to ``folder/quality`` and reports to ``folder/reports``. Returns the quality result
    for each run in ``dim_run``, with its ``report`` text if it has one.
    """
    quality_results = gate(star, f"{folder}/quality", scripts)
    reports = report_texts(write_reports(star, quality_results, f"{folder}/reports"))
    return quality_results.join(star.runs, "run_id", "left_semi").join(
        reports, "run_id", "left"
    )


def export_matrices(star: Star, folder: str, dialect: Dialect = Dialect()) -> DataFrame:
    """Write a TSV matrix and sample sheet for each exportable run; return the matrix lines."""
    exportable = exportable_runs(star)
    lines = write_through(matrix_lines(exportable, dialect))
    write_text_files(lines, COUNTS_FILE, ["line_no"], folder)
    write_text_files(
        sheet_lines(exportable, dialect), SAMPLES_FILE, ["sample_id"], folder
    )
    return lines
