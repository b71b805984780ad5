"""Resumable pipeline stages, each defining its inputs and how it processes pending runs.

A stage takes the runs that reached it and returns them with a ``status`` and, on failure, a
``reason``. Runs carry two fingerprints used to detect input changes: ``content`` and ``manifest``.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.labels import pass_if
from exprlake.operators.constraints import violated_constraints, meets_constraints
from exprlake.operators.provenance import SOURCE_FINGERPRINT
from exprlake.operators.quality import run_tallies
from exprlake.operators.summaries import REPORT_ORDER, report_lines
from exprlake.plans.curate import read_curated, withdraw_curated, write_curated
from exprlake.plans.gate import gate, read_quality_results
from exprlake.plans.ingest import publish_raw
from exprlake.plans.load import WAREHOUSE_TABLES, publish_runs, read_warehouse
from exprlake.plans.progress import (
    StageOutput,
    PendingRuns,
    fingerprint,
    reset_progress,
    process_pending_runs,
    load_or_checkpoint,
)
from exprlake.plans.publish import REPORT_FILE, withdraw_reports
from exprlake.plans.validate import Settings, read_headers, validate
from exprlake.session import checkpoint
from exprlake.sinks.files import write_text_files
from exprlake.sinks.table_set import TableSet
from exprlake.skew import LookupTable
from exprlake.sources.raw import RawLayer
from exprlake.sources.tables import RUN_KEY, Star
from exprlake.storage import exists


class RawReader(StageOutput):
    """Reads raw files by run and caches the result across stages."""

    def __init__(self, read_raw: Callable[[DataFrame], RawLayer], settings: Settings):
        super().__init__()
        self._read = read_raw
        self._dialect = settings.dialect

    def open(self, runs: PendingRuns) -> tuple:
        """Return the matrices, sample sheets and manifests for at least the given runs."""

        def read_inputs() -> tuple:
            raw = self._read(runs.table)
            return (
                *read_headers(raw.matrix_lines, raw.sheet_lines, self._dialect),
                raw.manifests,
            )

        return self.covering(runs, read_inputs)


@dataclass(frozen=True)
class PipelineStages:
    """The pipeline stages, each writing to its own subfolder of ``folder``.

    ``before_publish`` is called after a load has written its rows and before it commits them.
    ``scripts`` are user-defined checks that the quality gate runs against the whole warehouse.
    """

    spark: SparkSession
    folder: str
    settings: Settings = Settings()
    before_publish: Callable[[], None] | None = None
    scripts: DataFrame | None = None

    def raw_files(self, runs: DataFrame) -> RawLayer:
        """Read the ingested files for ``runs``, which must include digests as in ``dim_run``."""
        return RawLayer.read_files(f"{self.folder}/raw", runs)

    def warehouse(self, runs: LookupTable | None = None) -> Star:
        """Read all loaded runs, optionally filtered to ``runs``."""
        return read_warehouse(self.spark, f"{self.folder}/warehouse", runs)

    def run_sizes(self) -> DataFrame:
        """Return the counts recorded when each run was loaded."""
        return self._tables().read("run_sizes")

    def quality_results(self) -> DataFrame:
        """Return the latest quality result for each loaded run."""
        return read_quality_results(self.spark, f"{self.folder}/quality")

    def ingest(self, deliveries: DataFrame, files: DataFrame) -> DataFrame:
        """Publish verified deliveries and add their ``content`` and ``manifest`` fingerprints."""

        def process(pending: PendingRuns) -> None:
            valid_deliveries = pending.table.withColumn("status", F.lit("PASS"))
            publish_raw(valid_deliveries, files, f"{self.folder}/raw")

        source_columns = "counts_url", "samples_url", "compressed_sha256"
        fingerprints = {
            "content": fingerprint("counts_sha256", "samples_sha256"),
            "manifest": fingerprint(*SOURCE_FINGERPRINT, *source_columns),
        }
        return self._resume(
            "ingest", deliveries.withColumns(fingerprints), process, F.col("manifest")
        )

    def validate(self, runs: DataFrame, raw: RawReader) -> DataFrame:
        """Validate runs, revalidating only if their files or the settings have changed."""

        def process(pending: PendingRuns) -> DataFrame:
            matrices, sheets, _ = raw.open(pending)
            folder = f"{self.folder}/validation"
            results = validate(
                matrices, sheets, folder, self.settings.null_limit, pending.table
            )
            return results.withColumnRenamed("message", "reason")

        input_hash = fingerprint("content", F.lit(repr(self.settings)))
        return self._resume("validate", runs, process, input_hash)

    def curate(self, runs: DataFrame, raw: RawReader) -> DataFrame:
        """Curate the runs that have a readable manifest."""

        def process(pending: PendingRuns) -> None:
            matrices, sheets, manifests = raw.open(pending)
            manifests = checkpoint(pending.pick(manifests))
            write_curated(
                matrices, sheets, manifests, manifests, f"{self.folder}/curated"
            )

        runs_with_manifest = runs.where(F.isnotnull("manifest"))
        return self._resume("curate", runs_with_manifest, process, self._curated_from())

    def load(self, runs: DataFrame, metrics_cache: StageOutput) -> DataFrame:
        """Load curated runs. On failure, ``reason`` lists the violated constraints.

        Run metrics are checkpointed first, so an interrupted load does not recount the fact rows.
        """

        def process(pending: PendingRuns) -> DataFrame:
            curated = read_curated(
                self.spark, f"{self.folder}/curated", pending, exactly=False
            )
            lazy_metrics = run_tallies(curated.among(pending))
            checkpoint_dir = f"{self.folder}/progress/tallies"
            run_metrics = metrics_cache.covering(
                pending,
                lambda: load_or_checkpoint(checkpoint_dir, pending, lazy_metrics),
            )
            publish_runs(
                curated, run_metrics, f"{self.folder}/warehouse", self.before_publish
            )
            status = pass_if(meets_constraints())
            reason = violated_constraints()
            return run_metrics.withColumns({"status": status, "reason": reason})

        return self._resume("load", runs, process, self._curated_from())

    def gate(self, runs: DataFrame, metrics_cache: StageOutput) -> DataFrame:
        """Run the quality gate on loaded runs. On failure, ``reason`` lists the failed checks.

        Scripts query the whole warehouse, so they rerun whenever they or the warehouse change.
        """

        def process(pending: PendingRuns) -> DataFrame:
            run_metrics = metrics_cache.covering(
                pending, lambda: run_tallies(self.warehouse(pending))
            )
            folder = f"{self.folder}/quality"
            results = gate(
                self.warehouse(), folder, self.scripts, pending.pick(run_metrics)
            )
            return results.withColumnRenamed("failed_checks", "reason")

        script_inputs = []
        if self.scripts is not None:
            script_inputs = (
                sorted(map(repr, self.scripts.collect()))
                + self._tables().commits()[-1:]
            )
        digest = hashlib.sha256(repr(script_inputs).encode()).hexdigest()
        return self._resume("gate", runs, process, self._curated_from(F.lit(digest)))

    def report(self, runs: DataFrame) -> DataFrame:
        """Write reports for runs that passed the gate, regenerating them when its inputs change."""

        def process(pending: PendingRuns) -> None:
            table_names = ("dim_run", "run_sizes", "dim_sample")
            *run_tables, samples = self._tables().read_together(
                *table_names, among=pending, exactly=False
            )
            lines = report_lines(
                *map(pending.pick, run_tables), samples, self.quality_results()
            )
            write_text_files(lines, REPORT_FILE, REPORT_ORDER, f"{self.folder}/reports")

        return self._resume("report", runs, process, F.col("inputs"))

    def withdraw(self, stage: str, runs: DataFrame) -> None:
        """Withdraw stale ``curate`` or ``report`` output for runs that now fail before it."""
        output_dir, withdraw_output = {
            "curate": (f"{self.folder}/curated", withdraw_curated),
            "report": (f"{self.folder}/reports", withdraw_reports),
        }[stage]
        if not exists(self.spark, output_dir):
            return
        failed_runs = LookupTable(runs.select("run_id"), RUN_KEY)
        if not failed_runs.is_empty:
            reset_progress(f"{self.folder}/progress/{stage}", failed_runs)
            withdraw_output(failed_runs.table, output_dir)

    def _tables(self) -> TableSet:
        return TableSet(self.spark, f"{self.folder}/warehouse", WAREHOUSE_TABLES)

    def _curated_from(self, *extra_columns: Column) -> Column:
        return fingerprint(
            "content", "manifest", F.lit(repr(self.settings.dialect)), *extra_columns
        )

    def _resume(
        self, stage: str, runs: DataFrame, process: Callable, input_hash: Column
    ) -> DataFrame:
        return process_pending_runs(
            f"{self.folder}/progress/{stage}", runs, input_hash, process
        )
