"""Live status board of run progress, built from a stream of stage summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from exprlake.functions.labels import is_pass
from exprlake.session import checkpoint
from exprlake.sinks.table_set import Batch, TableSpec, TableSet
from exprlake.skew import LookupTable, first_per_group, union_by_name
from exprlake.sources.documents import STAGES, SUMMARY_KEY, scan_summaries
from exprlake.sources.tables import RUN_KEY
from exprlake.streaming.runner import start_merge_stream

BOARD_TABLES = {
    "runs": TableSpec(
        "run_id string, last_stage string, saved_at timestamp, status string, next_stage string",
        RUN_KEY,
        bucketed=True,
    )
}


def track_stages(
    stage_results: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track each run's furthest stage, that stage's latest status, and the next stage to run."""
    tables = TableSet(stage_results.sparkSession, folder, BOARD_TABLES)

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        summaries = checkpoint(
            scan_summaries(batch_df).select(*SUMMARY_KEY, "status", "accepted")
        )
        updates = summaries.where("accepted").withColumnRenamed("stage", "last_stage")
        stored_runs = tables.read("runs", among=LookupTable.of_keys(updates))

        stage_order = F.lit([*STAGES, "report"])
        stage_position = F.array_position(stage_order, F.col("last_stage")).cast("int")
        furthest = first_per_group(
            union_by_name(updates, stored_runs),
            RUN_KEY,
            [stage_position.desc(), F.desc("saved_at")],
        )
        next_stage = F.when(is_pass(), F.get(stage_order, stage_position)).otherwise(
            F.col("last_stage")
        )
        batch.write(runs=furthest.withColumn("next_stage", next_stage))

    return start_merge_stream(stage_results, tables, merge_batch, every)


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """Read the status board maintained by :func:`track_stages`."""
    return TableSet(spark, folder, BOARD_TABLES).read("runs")
