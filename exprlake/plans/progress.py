"""Persistent tracking of which runs have completed a stage, and with which inputs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import is_pass
from exprlake.session import write_through
from exprlake.sinks.table_set import Batch, TableSpec, TableSet
from exprlake.skew import LookupTable, union_by_name
from exprlake.sources.tables import RUN_KEY

# Per-run hashes that are propagated between stages when available.
SIGNATURE_COLUMNS = ("content", "manifest", "counts_sha256", "samples_sha256")

_COLUMNS = ("run_id", "inputs", "status", "reason", *SIGNATURE_COLUMNS)
PROGRESS_TABLES = {
    "runs": TableSpec(", ".join(f"{name} string" for name in _COLUMNS), RUN_KEY)
}


class PendingRuns(LookupTable):
    """The runs a stage must process.

    ``all_fresh`` is true if the upstream stage has just processed all of them.
    """

    def __init__(self, runs: DataFrame):
        is_fresh = F.col("fresh") if "fresh" in runs.columns else F.lit(False)
        hashes = (
            F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "run_id", "inputs")))
            for seed in (0, 1)
        )
        signature = F.concat_ws("_", F.count(F.lit(1)), *hashes)
        super().__init__(runs, RUN_KEY, fresh=F.count_if(is_fresh), signature=signature)
        self.all_fresh = self.totals["fresh"] == self.count


class StageOutput[T]:
    """Caches a stage's output for its pending runs so that the next stage can reuse it."""

    def __init__(self):
        self._value = None

    def covering(self, runs: PendingRuns, compute: Callable[[], T]) -> T:
        """Return a value covering at least ``runs``, reusing the cached one if all are fresh."""
        if self._value is None or not runs.all_fresh:
            self._value = compute()
        return self._value


def fingerprint(*columns: Column | str) -> Column:
    """Hash several columns into one SHA-256 digest, distinguishing nulls from strings."""
    return F.sha2(F.to_json(F.array(*columns)), 256)


def process_pending_runs(
    folder: str,
    runs: DataFrame,
    input_hash: Column,
    process: Callable[[PendingRuns], DataFrame | None],
) -> DataFrame:
    """Call ``process`` with the runs not yet recorded as completed for this ``input_hash``.

    ``process`` must be idempotent. It returns a ``status`` and ``reason`` per run, or None if all
    pass. The result contains all ``runs`` with their signature columns, their new or stored status
    and reason, and a ``fresh`` flag that is true for runs processed by this call.
    """
    progress = TableSet(runs.sparkSession, folder, PROGRESS_TABLES)
    join_keys = ["run_id", "inputs"]
    is_first_attempt = not progress.commits()
    stored_runs = progress.read("runs")
    runs = union_by_name(
        runs.drop("status", "reason").withColumn("inputs", input_hash),
        stored_runs.limit(0),
    )
    completed = stored_runs.where(F.isnotnull("status")).select(
        *join_keys, "status", "reason"
    )
    pending = PendingRuns(runs.join(completed, join_keys, "left_anti"))
    results = runs.drop("status", "reason").join(completed, join_keys).select(*_COLUMNS)
    results = (results if is_first_attempt else write_through(results)).withColumn(
        "fresh", F.lit(False)
    )
    if pending.is_empty:
        return results

    if not is_first_attempt:
        # Invalidate the stored status first, since these runs' output is about to be overwritten.
        progress.publish(runs=pending.table)
    processed = pending.table.withColumn("status", F.lit("PASS"))
    statuses = process(pending)
    if statuses is not None:
        reason = F.when(~is_pass(), F.col("reason")).alias("reason")
        statuses = statuses.select("run_id", "status", reason)
        processed = processed.drop("status", "reason").join(statuses, "run_id")
    processed = progress.publish(runs=processed).read("runs")
    return results.unionByName(processed.withColumn("fresh", F.lit(True)))


def load_or_checkpoint(folder: str, runs: PendingRuns, df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, or load an earlier attempt's checkpoint for the same runs and inputs."""
    store = TableSet(df.sparkSession, folder, {"rows": TableSpec(df.schema.toDDL())})
    signature = runs.totals["signature"]
    matching_commits = [
        commit for commit in store.commits() if commit.endswith(f"-{signature}")
    ]
    batch = (
        Batch(store, matching_commits[-1])
        if matching_commits
        else store.publish(signature, rows=df)
    )
    return batch.read("rows")


def reset_progress(folder: str, runs: LookupTable) -> None:
    """Mark the runs as incomplete so that they are reprocessed if they reach the stage again."""
    progress = TableSet(runs.table.sparkSession, folder, PROGRESS_TABLES)
    completed = LookupTable(
        progress.read("runs", among=runs).where(F.isnotnull("status")), RUN_KEY
    )
    if not completed.is_empty:
        progress.publish(runs=completed.table.withColumn("status", F.lit(None)))
