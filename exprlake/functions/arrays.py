"""Executor-side conversions between Arrow, NumPy and Python rows."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ArrowLists = pa.Array | pa.ChunkedArray

# Keep batches small because a single row can hold a 1 MB block.
_RESULT_BATCH_ROWS = 64


def map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the tuples it yields as rows."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), _RESULT_BATCH_ROWS):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(map_partition, schema)


def flatten_lists(lists: ArrowLists, field: str | None = None) -> np.ndarray:
    """Flatten Arrow lists into a 1-D array, optionally extracting one struct ``field``."""
    elements = pc.list_flatten(lists)
    return np.asarray(elements if field is None else pc.struct_field(elements, field))


def owners(lists: ArrowLists) -> np.ndarray:
    """Return the parent list index of each element returned by :func:`flatten_lists`."""
    return np.repeat(np.arange(len(lists)), np.asarray(pc.list_value_length(lists)))


def as_matrix(lists: ArrowLists) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_dense_matrix(
    vectors: pa.Table, value_col: str, gene_ids: np.ndarray
) -> np.ndarray:
    """Convert the array column ``value_col`` to a dense matrix with one column per gene.

    ``gene_ids`` must be sorted. Missing values are filled with NaN.
    """
    matrix = np.full((len(vectors), len(gene_ids)), np.nan)
    col_idx = np.searchsorted(gene_ids, flatten_lists(vectors["genes"]))
    matrix[owners(vectors["genes"]), col_idx] = flatten_lists(vectors[value_col])
    return matrix


def to_dense_log_cpm(vectors: pa.Table, gene_ids: np.ndarray) -> np.ndarray:
    """Convert sample vectors to a dense matrix of log2(1 + counts per million)."""
    return np.log2(
        1
        + 1e6
        * to_dense_matrix(vectors, "reads", gene_ids)
        / np.asarray(vectors["total"])[:, None]
    )
