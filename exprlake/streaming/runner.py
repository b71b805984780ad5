"""Merge a stream into stored tables with exactly-once semantics.

Late rows must never be dropped, so a watermark cannot be used to evict entries from a state store.
State is kept in the stored tables instead, and each micro-batch reads only the affected buckets and
rewrites only the affected keys. A bucket is compacted once many micro-batches have written to it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from exprlake.sinks.table_set import Batch, TableSet

MAX_LIVE_BATCHES = 32


def start_merge_stream(
    stream: DataFrame,
    tables: TableSet,
    merge_fn: Callable[[DataFrame, Batch], None],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``merge_fn`` with each micro-batch and a ``Batch`` to write to, then commit the writes.

    Each commit records the micro-batch ID, so a batch replayed after a restart is skipped.
    ``every`` is the trigger interval, such as ``"1 minute"``. By default, the query processes all
    available data and then stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_label = f"stream{batch_id}"
        if tables.has(commit_label):
            return
        tables.compact(min_parts=MAX_LIVE_BATCHES)
        batch = tables.begin(commit_label)
        merge_fn(batch_df, batch)
        batch.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{tables.folder}/_stream").start()
