"""Hash and write whole files that are stored as one row per line.

Computing a SHA-256 and writing a single output file both require the bytes in order, so each file
is processed by one task. Spark sorts the lines, spilling as needed, and the task holds one Arrow
batch in memory at a time.
"""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import map_to_rows


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Concatenate each batch's consecutive lines from the same file into ``(key, chunk)`` pairs."""
    for batch in batches:
        encoded_keys = pc.run_end_encode(batch.column(0))
        lines = batch.column(1)
        grouped_lines = pa.ListArray.from_arrays(
            [0, *encoded_keys.run_ends.to_pylist()], lines
        )
        chunks = pc.binary_join(grouped_lines, pa.scalar(b"", lines.type))
        yield from zip(encoded_keys.values.to_pylist(), chunks.to_pylist())


def aggregate_file_bytes(
    lines: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregate_fn: Callable[[str, Iterator[bytes]], tuple],
    schema: str,
) -> DataFrame:
    """Return one row per file by applying ``aggregate_fn`` to its key and LF-terminated lines."""

    def aggregate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_key, keyed_chunks in groupby(_pieces(batches), itemgetter(0)):
            yield aggregate_fn(file_key, map(itemgetter(1), keyed_chunks))

    sorted_lines = lines.repartition(key).sortWithinPartitions(key, *order_by)
    line_bytes = F.concat("line", F.lit("\n")).cast("binary").alias("text")
    return map_to_rows(sorted_lines.select(key, line_bytes), aggregate_batches, schema)


def _size_and_sha256(run_id: str, chunks: Iterator[bytes]) -> tuple:
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return run_id, size, digest.hexdigest()


def digest_lines(lines: DataFrame) -> DataFrame:
    """Compute the size in ``bytes`` and the ``sha256`` of each run's file."""
    schema = "run_id string, bytes long, sha256 string"
    non_null_lines = lines.where(F.isnotnull("line"))
    return aggregate_file_bytes(
        non_null_lines, "run_id", ["line_no"], _size_and_sha256, schema
    )
