"""The six stages as one resumable job: ingest, validate, curate, load, gate and report.

Each stage processes all runs as one batch. A failed run skips the later stages without blocking
other runs. Restarting the job reruns only incomplete stages and those whose inputs or settings
have changed.

If a run that previously passed now fails, its report is withdrawn, as are its curated rows if it
is invalid. Its last successful load stays in the warehouse, and that load's raw files are retained.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import is_pass
from exprlake.functions.numbers import coalesce_zero
from exprlake.operators.provenance import detect_source_changes, raw_signatures
from exprlake.operators.summaries import run_contents
from exprlake.plans.ingest import verify_requests
from exprlake.plans.stages import StageOutput, RawReader, PipelineStages
from exprlake.session import checkpoint
from exprlake.skew import union_by_name
from exprlake.sources.raw import RawLayer
from exprlake.sources.tables import Star


def _is_loaded() -> Column:
    return F.col("outcome").isin("QUALITY_FAILED", "REPORTED")


def _failed_run_outcomes(runs: DataFrame, outcome: str) -> DataFrame:
    return runs.where(~is_pass()).select(
        "run_id", F.lit(outcome).alias("outcome"), "reason"
    )


def _not_loaded_by_other_run() -> Column:
    """Match requests whose content has not been loaded by another run.

    A request that matches its own run is resumed, as it may have been interrupted after the load.
    """
    return F.isnull("matched_run_id") | (F.col("matched_run_id") == F.col("run_id"))


class Lake(PipelineStages):
    """A data lake folder and the jobs that populate it."""

    def run(
        self, requests: DataFrame, files: DataFrame, skip_loaded: bool = False
    ) -> DataFrame:
        """Run the pipeline end to end, from source files to reports.

        Returns each request's ``outcome``, the ``reason`` if it failed, and its row counts if it
        was loaded. ``skip_loaded`` skips requests whose content was already loaded by another run
        and passes the quality gate.
        """
        deliveries = verify_requests(requests, files)
        if skip_loaded:
            load_plan = detect_source_changes(deliveries, self.warehouse())
            deliveries = checkpoint(load_plan.where(_not_loaded_by_other_run()))
        outcomes = self._process(deliveries, files)

        combined = union_by_name(
            deliveries.select("run_id", "dataset"),
            outcomes,
            self.run_sizes().withColumnsRenamed(
                {"genes": "gene_count", "samples": "sample_count"}
            ),
            self.quality_results().select("run_id", "failed_count"),
        )
        runs = combined.groupBy("run_id").agg(
            *(F.max(name).alias(name) for name in combined.columns[1:])
        )
        count_columns = {
            name: F.when(_is_loaded(), F.col(name)) for name in combined.columns[4:]
        }
        return runs.where(F.isnotnull("outcome")).withColumns(count_columns)

    def load_changed(
        self, requests: DataFrame, files: DataFrame, loaded: Star | None = None
    ) -> DataFrame:
        """Load incrementally, skipping content that is in ``loaded`` and passes the quality gate.

        ``loaded`` defaults to this lake's warehouse. Returns each request's ``action`` and the
        number of fact rows its run added to the lake.
        """
        load_plan = checkpoint(
            detect_source_changes(
                verify_requests(requests, files), loaded or self.warehouse()
            )
        )
        changed = load_plan.where("action = 'PROCESS'")
        outcomes = self._process(
            changed if loaded else load_plan.where(_not_loaded_by_other_run()), files
        )

        new_runs = changed.join(outcomes.where(_is_loaded()), "run_id", "left_semi")
        new_run_sizes = self.run_sizes().join(new_runs, "run_id", "left_semi")
        facts_added = coalesce_zero("expression_rows").alias("facts_added")
        return load_plan.join(new_run_sizes, "run_id", "left").select(
            "run_id", "dataset", "action", "matched_run_id", facts_added
        )

    def load_raw(self, raw: RawLayer) -> DataFrame:
        """Validate, curate and load raw runs, then return a summary of each warehouse run."""
        reader = RawReader(raw.only, self.settings)
        validated = self.validate(checkpoint(raw_signatures(raw)), reader)
        self.withdraw("curate", validated.where(~is_pass() | F.isnull("manifest")))
        self.load(self.curate(validated.where(is_pass()), reader), StageOutput())
        return run_contents(self.warehouse()).drop("loaded_at")

    def _process(self, deliveries: DataFrame, files: DataFrame) -> DataFrame:
        """Run all stages and return each run's ``outcome`` and ``reason``."""
        reader = RawReader(self.raw_files, self.settings)
        metrics_cache = StageOutput()
        ingest_failures = _failed_run_outcomes(
            deliveries.withColumn("reason", F.col("status")), "INGEST_FAILED"
        )
        validated = self.validate(
            self.ingest(deliveries.where(is_pass()), files), reader
        )
        failures = union_by_name(
            ingest_failures, _failed_run_outcomes(validated, "VALIDATION_FAILED")
        )
        self.withdraw("curate", failures)

        loaded = self.load(
            self.curate(validated.where(is_pass()), reader), metrics_cache
        )
        gate_results = self.gate(loaded.where(is_pass()), metrics_cache)
        failures = union_by_name(
            failures,
            _failed_run_outcomes(loaded, "LOAD_FAILED"),
            _failed_run_outcomes(gate_results, "QUALITY_FAILED"),
        )
        self.withdraw("report", failures)

        reported = self.report(gate_results.where(is_pass()))
        return union_by_name(
            failures, reported.select("run_id", F.lit("REPORTED").alias("outcome"))
        )
