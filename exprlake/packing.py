"""Pack rows into arrays by key, so that a shuffle or sort handles each long key only once.

Spark's ``collect_list`` sorts all of a task's rows once it has seen a few keys, and grouping by a
nearly unique key buffers every row. Both spill. Here each task processes one bounded chunk at a
time. Results do not depend on row order, but packing works best when rows are clustered by key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from exprlake.functions.arrays import owners

CHUNK_ROWS = 250_000


def pack_table(rows: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Group to one row per key, collecting the other columns into index-aligned lists."""
    value_columns = [name for name in rows.column_names if name not in keys]
    groups = rows.group_by(list(keys), use_threads=False)
    packed = groups.aggregate([(name, "list") for name in value_columns])
    packed = packed.select([*keys, *(f"{name}_list" for name in value_columns)])
    return packed.rename_columns([*keys, *value_columns])


def unpack_table(packed: pa.Table, value_columns: Sequence[str]) -> pa.Table:
    """Flatten the given list columns into a table with one row per element."""
    return pa.table({name: pc.list_flatten(packed[name]) for name in value_columns})


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int, size_column: str | None = None
) -> Iterator[pa.Table]:
    """Yield tables of about ``chunk_size`` rows, or elements if ``size_column`` is given.

    ``size_column`` names a column of either lists or integer sizes.
    """
    buffer, remaining = [], chunk_size
    for batch in batches:
        while len(batch):
            sizes = batch[size_column] if size_column else pa.repeat(1, len(batch))
            if not pa.types.is_integer(sizes.type):
                sizes = pc.list_value_length(sizes)
            cumulative_sizes = np.cumsum(np.asarray(sizes))
            num_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining)) + 1, len(batch)
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
            remaining = remaining - cumulative_sizes[num_rows - 1]
            if remaining <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], chunk_size
    if buffer:
        yield pa.Table.from_batches(buffer)


def map_chunks(
    rows: DataFrame,
    transform: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    chunk_size: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to each partition, one bounded chunk at a time."""
    chunk_size = chunk_size or CHUNK_ROWS

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_size):
            yield from transform(chunk).to_batches()

    return rows.mapInArrow(transform_partition, schema)


def pack(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect non-key columns into arrays by key without a shuffle. A key may yield several rows."""
    key_fields = [StructField(name, rows.schema[name].dataType) for name in keys]
    array_fields = [
        StructField(f.name, ArrayType(f.dataType))
        for f in rows.schema
        if f.name not in keys
    ]
    return map_chunks(
        rows,
        lambda chunk: pack_table(chunk, keys),
        StructType(key_fields + array_fields),
    )


def collect_arrays(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return one row per key, with the other columns in a sorted array of structs called ``name``."""
    zipped = F.arrays_zip(*(column for column in rows.columns if column not in keys))
    sorted_structs = F.sort_array(F.flatten(F.collect_list(zipped)))
    return pack(rows, keys).groupBy(*keys).agg(sorted_structs.alias(name))


def key_start_mask(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each key in a sorted table."""
    key_changed = np.zeros(len(table) - 1, bool)
    for key in keys:
        current = table[key][1:]
        previous = table[key][:-1]
        null_mismatch = pc.xor(current.is_null(), previous.is_null())
        key_changed |= np.asarray(
            pc.coalesce(pc.not_equal(current, previous), null_mismatch), bool
        )
    return np.append(True, key_changed)


def _merge_sorted_packs(
    packed: pa.Table,
    keys: list[str],
    sort_keys: list[tuple[str, str]],
    sums: Sequence[str],
) -> pa.Table:
    is_key_start = key_start_mask(packed, keys)
    value_columns = [name for name in packed.column_names if name not in keys]
    group_ids = (np.cumsum(is_key_start) - 1)[owners(packed[value_columns[0]])]
    rows = (
        unpack_table(packed, value_columns)
        .append_column("_owner", pa.array(group_ids))
        .combine_chunks()
    )
    rows = rows.sort_by([("_owner", "ascending"), *sort_keys])
    item_starts = np.flatnonzero(key_start_mask(rows, ["_owner", sort_keys[0][0]]))
    deduplicated = {
        name: rows[name].take(item_starts).combine_chunks()
        for name in rows.column_names
    }
    for name in deduplicated.keys() & sums:
        deduplicated[name] = pa.array(
            np.add.reduceat(np.asarray(rows[name]), item_starts)
        )
    offsets = np.searchsorted(
        np.asarray(deduplicated["_owner"]), np.arange(is_key_start.sum() + 1)
    )
    merged = {name: packed[name].filter(is_key_start) for name in keys}
    merged |= {
        name: pa.ListArray.from_arrays(offsets, deduplicated[name])
        for name in value_columns
    }
    return pa.table(merged).select(packed.column_names).cast(packed.schema)


def make_sorted_merger(
    merge: Callable[[pa.Table], pa.Table], size_column: str, chunk_size: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Return a function that applies ``merge`` to a sorted partition, one chunk at a time.

    ``merge`` must return one row per key.
    """

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for chunk in _iter_chunks(batches, chunk_size, size_column):
            merged = merge(pa.concat_tables([*carryover, chunk]))
            yield from merged[:-1].to_batches()
            carryover = [merged[-1:]]
        for last_row in carryover:
            yield from last_row.to_batches()

    return merge_chunks


def merge_packs(
    packed: DataFrame, keys: Sequence[str], item_column: str, **order_by: str
) -> DataFrame:
    """Merge packed rows into one per key, deduplicated and sorted ascending by ``item_column``.

    Among duplicates, the first by ``order_by`` is kept; it maps column names to ``"ascending"`` or
    ``"descending"``. A column named ``copies`` is summed instead. Null keys and items compare equal.
    A task holds only one chunk and one key's distinct items, regardless of the number of duplicates.
    """
    keys, sort_keys = list(keys), [(item_column, "ascending"), *order_by.items()]
    merge = make_sorted_merger(
        lambda chunk: _merge_sorted_packs(chunk, keys, sort_keys, ["copies"]),
        item_column,
        CHUNK_ROWS,
    )
    return (
        packed.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge, packed.schema)
    )


def count_packed_items(
    packed: DataFrame, keys: Sequence[str], item_column: str
) -> DataFrame:
    """Return each key's distinct ``item_column`` values, with their occurrence counts in ``copies``."""
    ones = F.array_repeat(F.lit(1).cast("long"), F.size(item_column))
    return merge_packs(packed.withColumn("copies", ones), keys, item_column)


def count_items(rows: DataFrame, keys: Sequence[str], item_column: str) -> DataFrame:
    """Like :func:`count_packed_items` for unpacked rows, dropping those with a null key or item."""
    return count_packed_items(
        pack(rows.select(*keys, item_column).dropna(), keys), keys, item_column
    )
