"""Count facts by key and match them to dimensions without shuffling a row per gene, sample or fact.

Each task pre-aggregates a chunk of rows into one *tile* per run: the distinct genes and samples
with their counts, and the populated cells of that matrix, run-length encoded as ranges. A full
matrix is a single range. One shuffle co-locates a run's tiles, regardless of input order. To limit
skew, a large run is hash-partitioned by sample into *parts* of about a million facts, which are
merged independently.
"""

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from exprlake import packing
from exprlake.functions.arrays import ArrowLists, flatten_lists
from exprlake.functions.labels import any_null
from exprlake.functions.short_numbers import decode_varints, encode_varints
from exprlake.packing import key_start_mask, map_chunks, make_sorted_merger
from exprlake.skew import union_by_name
from exprlake.sources.tables import CELL_KEY, GENE_KEY, SAMPLE_KEY, Star

_PARENTS = ("gene", "sample")
_PARTITION_KEYS = ("run_id", "part")
_SUM_COLUMNS = (
    "keyed_facts",
    "negative_facts",
    "non_positive_lengths",
    "incomplete_samples",
    "null_rows",
)
_CHUNKS_PER_PARTITION = 4

# Cells are indexed in sample-major order. ``size`` is the number of cells and ids in a tile.
# Integer lists are varint-encoded for the shuffle, since scattered facts need several integers each.
_SORTED_COLUMNS = ("gene_id", "starts")
_ENCODED_COLUMNS = (
    *_SORTED_COLUMNS,
    "lengths",
    "gene_facts",
    "gene_copies",
    "sample_facts",
    "sample_copies",
)
_TILE_SCHEMA = ", ".join(
    [
        "run_id string, part long, size long, sample_id array<string>",
        *(f"{name} array<byte>" for name in _ENCODED_COLUMNS),
        *(f"{name} long" for name in _SUM_COLUMNS),
    ]
)
_METRICS_SCHEMA = (
    "run_id string, repeated_parents long, distinct_keys long, fact_rows long, "
    "gene_links long, sample_links long, gene_orphans long, sample_orphans long, "
    "gene_rows long, sample_rows long, null_gene_ids long, "
) + ", ".join(f"{name} long" for name in _SUM_COLUMNS)


def _make_table_encoder(ddl: str) -> Callable[[dict], pa.Table]:
    """Return a function that builds a table with schema ``ddl`` from a dict of columns.

    Integer lists are varint-encoded, and missing columns are filled with nulls.
    """
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def encode_table(columns: dict) -> pa.Table:
        nulls = {
            field.name: pa.nulls(len(columns["run_id"]), field.type) for field in schema
        }
        list_cols = columns.keys() & _ENCODED_COLUMNS
        encoded = {
            name: encode_varints(columns[name], name in _SORTED_COLUMNS)
            for name in list_cols
        }
        return pa.table(nulls | columns | encoded).cast(schema)

    return encode_table


def _decode_tiles(tiles: pa.Table) -> pa.Table:
    """Decode the varint-encoded list columns of ``tiles``."""
    decoded = {
        name: decode_varints(tiles[name].combine_chunks(), name in _SORTED_COLUMNS)
        for name in _ENCODED_COLUMNS
    }
    return pa.table(dict(zip(tiles.column_names, tiles.columns)) | decoded)


def _dense_ranks(values: pa.ChunkedArray | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return each value's zero-based dense rank and the sorted distinct values, including null."""
    array = (
        pa.array(values) if isinstance(values, np.ndarray) else values.combine_chunks()
    )
    encoded = array.dictionary_encode(null_encoding="encode")
    order = np.asarray(pc.sort_indices(encoded.dictionary))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return ranks[np.asarray(encoded.indices)], encoded.dictionary.take(order)


def _sum_by_group(
    group_idx: np.ndarray, values: np.ndarray | pa.ChunkedArray | int, n_groups: int
) -> np.ndarray:
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_idx, np.asarray(values, np.int64))
    return sums


def _list_lengths(lists: ArrowLists) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)


class _AxisIndex:
    """The sorted distinct ``ids`` of each group, concatenated into one array.

    ``owner`` holds the group of each distinct id, and ``place`` maps each input id to its index.
    """

    def __init__(
        self, group_idx: np.ndarray, ids: pa.ChunkedArray | np.ndarray, n_groups: int
    ):
        ranks, distinct_ids = _dense_ranks(ids)
        self.place, pairs = _dense_ranks(group_idx * len(distinct_ids) + ranks)
        self.owner, ranks = np.divmod(np.asarray(pairs), len(distinct_ids))
        self.ids = distinct_ids.take(ranks)
        self.offsets = np.searchsorted(self.owner, np.arange(n_groups + 1))

    def columns(self, parent: str, **counts: np.ndarray | int) -> dict[str, pa.Array]:
        """Return list columns holding each group's ids and each of ``counts`` summed by id."""
        sums = {
            name: _sum_by_group(self.place, values, len(self.ids))
            for name, values in counts.items()
        }
        return {
            f"{parent}_{name}": pa.ListArray.from_arrays(self.offsets, values)
            for name, values in {"id": self.ids, **sums}.items()
        }


def _encode_cell_ranges(
    genes: _AxisIndex, samples: _AxisIndex, gene_idx: np.ndarray, sample_idx: np.ndarray
) -> dict:
    """Encode the distinct cells as ranges. ``gene_idx`` and ``sample_idx`` index the axes' input ids."""
    heights = np.diff(genes.offsets)
    widths = np.diff(samples.offsets)
    tile_idx = samples.owner
    # Leave a gap of one index after each tile so that a range never spans two tiles.
    tile_offsets = np.append(0, np.cumsum(heights * widths + 1))
    sample_starts = (
        tile_offsets[tile_idx]
        + (np.arange(len(tile_idx)) - samples.offsets[tile_idx]) * heights[tile_idx]
    )
    cells = np.sort(
        (sample_starts - genes.offsets[tile_idx])[samples.place[sample_idx]]
        + genes.place[gene_idx]
    )
    starts = cells[np.diff(cells, prepend=-2) > 1]
    lengths = cells[np.diff(cells, append=tile_offsets[-1]) > 1] - starts + 1
    offsets = np.searchsorted(starts, tile_offsets)
    range_tile_idx = np.repeat(np.arange(len(heights)), np.diff(offsets))
    return {
        "starts": pa.ListArray.from_arrays(
            offsets, starts - tile_offsets[range_tile_idx]
        ),
        "lengths": pa.ListArray.from_arrays(offsets, lengths),
        "size": heights + widths + _sum_by_group(range_tile_idx, lengths, len(heights)),
    }


def _decode_cell_ranges(tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each populated cell's gene and sample index into the flattened id lists of all tiles."""
    starts = flatten_lists(tiles["starts"])
    lengths = flatten_lists(tiles["lengths"])
    tile_idx = np.repeat(
        np.repeat(np.arange(len(tiles)), _list_lengths(tiles["starts"])), lengths
    )
    cells = np.arange(len(tile_idx)) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
    heights = _list_lengths(tiles["gene_id"])
    widths = _list_lengths(tiles["sample_id"])
    sample_idx, gene_idx = np.divmod(cells, heights[tile_idx])
    return (
        gene_idx + (np.cumsum(heights) - heights)[tile_idx],
        sample_idx + (np.cumsum(widths) - widths)[tile_idx],
    )


def _find_large_runs(star: Star, limit: int) -> pa.Table:
    """Return the number of ``parts`` for each run with more than ``limit`` facts."""
    sizes = star.sizes
    if sizes is None:
        sizes = star.facts.groupBy("run_id").agg(F.count("*").alias("expression_rows"))
    runs = sizes.select(
        "run_id", F.ceil(F.col("expression_rows") / limit).alias("parts")
    )
    large_runs = [run.asDict() for run in runs.where("parts > 1").collect()]
    return pa.Table.from_pylist(large_runs, to_arrow_schema(runs.schema))


def _build_tiles(df: DataFrame, large_runs: pa.Table, limit: int) -> DataFrame:
    """Pre-aggregate fact or dimension rows into tiles, summing their flag columns.

    Genes are replicated to every part of their run, but are counted as rows only in the first.
    """
    encode_table = _make_table_encoder(_TILE_SCHEMA)
    parents = [parent for parent in _PARENTS if f"{parent}_id" in df.columns]
    flag_cols = [name for name in _SUM_COLUMNS if name in df.columns]

    def aggregate_chunk(chunk: pa.Table) -> pa.Table:
        run_idx, run_ids = _dense_ranks(chunk["run_id"])
        part_counts = np.asarray(
            large_runs["parts"]
            .take(pc.index_in(run_ids, large_runs["run_id"]))
            .fill_null(1)
        )
        part = (
            part_counts[run_idx] - 1
        )  # Genes get the last part and are replicated to the others below.
        if "sample" in parents and part.any():
            sample_idx, sample_ids = _dense_ranks(chunk["sample_id"].cast(pa.binary()))
            part = np.array(
                [zlib.crc32(sample_id or b"") for sample_id in sample_ids.to_pylist()]
            )[sample_idx]
            part %= part_counts[run_idx]
        parts = _AxisIndex(run_idx, part, len(run_ids))
        tile_idx, n_tiles = parts.place, len(parts.ids)
        tiles = {"run_id": run_ids.take(parts.owner), "part": parts.ids}
        tiles |= {
            name: _sum_by_group(tile_idx, chunk[name].fill_null(False), n_tiles)
            for name in flag_cols
        }
        axes = [
            _AxisIndex(tile_idx, chunk[f"{parent}_id"], n_tiles) for parent in parents
        ]
        if len(axes) == 1:
            tiles |= axes[0].columns(parents[0], copies=1)
            return encode_table(tiles | {"size": np.diff(axes[0].offsets)})
        for parent, axis in zip(parents, axes):
            tiles |= axis.columns(parent, facts=1)
        has_key = np.asarray(chunk["keyed_facts"])
        return encode_table(tiles | _encode_cell_ranges(*axes, has_key, has_key))

    tiles = map_chunks(df, aggregate_chunk, _TILE_SCHEMA, limit)
    if "sample" in parents:
        return tiles
    replicated = tiles.withColumn("part", F.explode(F.sequence(F.lit(0), "part")))
    return replicated.withColumns(
        {name: F.when(F.col("part") == 0, F.col(name)) for name in flag_cols}
    )


def _merge_tiles(tiles: pa.Table) -> dict:
    """Merge tiles into one per run and part. The input must be sorted by both keys."""
    is_first = key_start_mask(tiles, _PARTITION_KEYS)
    group_idx = np.cumsum(is_first) - 1
    n_groups = is_first.sum()
    axes = []
    merged = {name: tiles[name].filter(is_first) for name in _PARTITION_KEYS}
    merged |= {
        name: _sum_by_group(group_idx, tiles[name].fill_null(0), n_groups)
        for name in _SUM_COLUMNS
    }
    for parent in _PARENTS:
        ids = tiles[f"{parent}_id"]
        sizes = _list_lengths(ids)
        counts = {name: np.zeros(sizes.sum(), np.int64) for name in ("facts", "copies")}
        for name, values in counts.items():
            count_lists = tiles[f"{parent}_{name}"]
            values[np.repeat(np.asarray(count_lists.is_valid()), sizes)] = (
                flatten_lists(count_lists)
            )
        axes.append(
            _AxisIndex(np.repeat(group_idx, sizes), pc.list_flatten(ids), n_groups)
        )
        merged |= axes[-1].columns(parent, **counts)
    return merged | _encode_cell_ranges(*axes, *_decode_cell_ranges(tiles))


def _compute_tile_metrics(tiles: pa.Table) -> dict:
    """Compute from merged tiles the counts that joining facts to their dimensions would produce."""

    def sum_per_tile(list_col: str, values: np.ndarray) -> np.ndarray:
        return _sum_by_group(
            np.repeat(np.arange(len(tiles)), _list_lengths(tiles[list_col])),
            values,
            len(tiles),
        )

    metrics = {name: tiles[name] for name in ("run_id", *_SUM_COLUMNS)}
    duplicates = {}
    nulls = {}
    for parent, is_original in (
        ("gene", np.asarray(tiles["part"]) == 0),
        ("sample", True),
    ):
        id_col = f"{parent}_id"
        fact_counts = flatten_lists(tiles[f"{parent}_facts"])
        dim_counts = flatten_lists(tiles[f"{parent}_copies"])
        matches = dim_counts * np.asarray(pc.list_flatten(tiles[id_col]).is_valid())
        metrics[f"{parent}_links"] = sum_per_tile(
            id_col, fact_counts * np.maximum(matches, 1)
        )
        metrics[f"{parent}_orphans"] = sum_per_tile(
            id_col, fact_counts * (matches == 0)
        )
        metrics[f"{parent}_rows"] = sum_per_tile(id_col, dim_counts) * is_original
        duplicates[parent] = (
            sum_per_tile(id_col, np.maximum(matches - 1, 0)) * is_original
        )
        nulls[parent] = sum_per_tile(id_col, dim_counts - matches) * is_original
    return metrics | {
        "fact_rows": sum_per_tile("gene_facts", flatten_lists(tiles["gene_facts"])),
        "distinct_keys": sum_per_tile("lengths", flatten_lists(tiles["lengths"])),
        "repeated_parents": duplicates["gene"] + duplicates["sample"],
        "null_gene_ids": nulls["gene"],
    }


def compute_fact_metrics(star: Star) -> DataFrame:
    """Return partial counts of fact and dimension rows, violations, keys and joined rows to sum by run.

    ``star.sizes`` only determines which runs are split into parts and never affects the totals. If
    it is ``None``, this call eagerly scans the fact table's ``run_id`` column.
    """
    limit = _CHUNKS_PER_PARTITION * packing.CHUNK_ROWS
    encode_tiles = _make_table_encoder(_TILE_SCHEMA)
    encode_metrics = _make_table_encoder(_METRICS_SCHEMA)
    merge = make_sorted_merger(
        lambda tiles: encode_tiles(_merge_tiles(_decode_tiles(tiles))), "size", limit
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for merged in merge(batches):
            if len(merged):
                yield from encode_metrics(
                    _compute_tile_metrics(_decode_tiles(pa.table(merged)))
                ).to_batches()

    facts = star.facts.select(
        *CELL_KEY,
        (~any_null(CELL_KEY)).alias("keyed_facts"),
        (F.col("expression_value") < 0).alias("negative_facts"),
        any_null(star.facts.columns).alias("null_rows"),
    )
    genes = star.genes.select(
        *GENE_KEY,
        (F.col("gene_length") <= 0).alias("non_positive_lengths"),
        any_null(star.genes.columns).alias("null_rows"),
    )
    is_incomplete = any_null(star.samples.columns)
    samples = star.samples.select(
        *SAMPLE_KEY,
        is_incomplete.alias("incomplete_samples"),
        is_incomplete.alias("null_rows"),
    )
    large_runs = _find_large_runs(star, limit)
    tiles = union_by_name(
        *(_build_tiles(df, large_runs, limit) for df in (facts, genes, samples))
    )
    return (
        tiles.repartition(*_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS)
        .mapInArrow(aggregate_partition, _METRICS_SCHEMA)
    )
