"""Word shingle sets, and counts of the shingles unique to each document.

A shingle is represented by a 64-bit hash. For two documents of a million words each, the
probability of any hash collision between them is below one in ten million.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import flatten_lists, owners
from exprlake.functions.numbers import coalesce_zero
from exprlake.llm.words import (
    TokenizedTexts,
    bounded_slices,
    with_small_arrow_batches,
    to_list_array,
    lengths_to_offsets,
    sanitize_text,
    expand_ranges,
    rebatch_by_text_size,
    window_hashes,
)
from exprlake.session import default_task_count

_BYTES_PER_WORD = 6
_PACKET_TEXT_BYTES = 16 << 20
_SHARD_SHINGLES = 1_000_000


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles, concatenated, and the count per text.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words has a single shingle
    covering all its words, and a text without words has none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padded_lens = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = lengths_to_offsets(padded_lens)[:-1]
    n_windows = np.maximum(padded_lens - width + 1, 0)
    padded = np.zeros(padded_lens.sum(), np.uint64)
    padded[expand_ranges(starts, words.counts)] = words.hashes()
    shingles = window_hashes(padded, width)[expand_ranges(starts, n_windows)].view(
        np.int64
    )

    for start, end in pairwise(lengths_to_offsets(n_windows).tolist()):
        shingles[start:end].sort()
    text_idx = np.repeat(np.arange(len(texts)), n_windows)
    is_first = (np.diff(shingles, prepend=0) != 0) | (
        np.diff(text_idx, prepend=-1) != 0
    )
    return shingles[is_first], np.bincount(text_idx[is_first], minlength=len(texts))


def _occurs_once(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    is_duplicate = values[order[1:]] == values[order[:-1]]
    is_unique = np.ones(len(values), bool)
    is_unique[order[1:][is_duplicate]] = is_unique[order[:-1][is_duplicate]] = False
    return is_unique


def _group_by_shard(
    shard_ids: np.ndarray, num_shards: int, **columns: np.ndarray
) -> dict[str, pa.Array]:
    """Pack each column into one list per shard, so the shuffle moves fewer, larger rows."""
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids, minlength=num_shards)
    return {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }


def _to_shard_batch(list_columns: dict[str, pa.Array]) -> pa.RecordBatch:
    sizes = sum(
        np.asarray(pc.list_value_length(column)) for column in list_columns.values()
    )
    return pa.record_batch({"shard": np.arange(len(sizes)), **list_columns}).filter(
        sizes > 0
    )


def _partition_shingles(
    num_shards: int, shingles: np.ndarray, owner_ids: pa.Array
) -> pa.RecordBatch:
    """Hash-partition shingles. Duplicates within this chunk are emitted once, as ``shared``."""

    def assign_shards(values: np.ndarray) -> np.ndarray:
        return (((values >> 32) & 0xFFFFFF) % num_shards).astype(
            np.min_scalar_type(num_shards)
        )

    is_unique = _occurs_once(shingles) & np.asarray(owner_ids.is_valid())
    unique = shingles[is_unique]
    shared = np.asarray(pc.unique(pa.array(shingles[~is_unique])))
    owner_ids = np.asarray(owner_ids.filter(is_unique))
    return _to_shard_batch(
        _group_by_shard(
            assign_shards(unique),
            num_shards,
            own=unique.astype(np.int32),
            holders=owner_ids,
        )
        | _group_by_shard(
            assign_shards(shared), num_shards, shared=shared.astype(np.int32)
        )
    )


def _count_unique_by_owner(num_shards: int, packets: pa.Table) -> pa.Table:
    candidates = flatten_lists(packets["own"])
    is_unique = _occurs_once(
        np.concatenate([candidates, flatten_lists(packets["shared"])])
    )[: len(candidates)]
    ids, counts = np.unique(
        flatten_lists(packets["holders"])[is_unique], return_counts=True
    )
    shard_ids = (window_hashes(ids.view(np.uint64), 1) % np.uint64(num_shards)).astype(
        np.int64
    )
    return pa.table(
        _to_shard_batch(
            _group_by_shard(
                shard_ids, num_shards, ids=ids, counts=counts.astype(np.int32)
            )
        )
    )


def _sum_unique_counts(packets: pa.Table) -> pa.Table:
    partial_counts = pa.table(
        {
            "holder": flatten_lists(packets["ids"]),
            "count": flatten_lists(packets["counts"]),
        }
    )
    totals = partial_counts.group_by("holder", use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "n_unique"})


def _count_unique_shingles(
    df: DataFrame, extract_shingles: Callable, estimated_total: float
) -> DataFrame:
    """Return a lower bound on the number of globally unique shingles per owner.

    ``extract_shingles`` converts record batches into chunks of shingles and their owner ids, and
    ``estimated_total`` is the approximate number of shingles. Shingles are truncated to 32 bits
    for the shuffle; a collision can only lower the bound.
    """
    num_shards = max(
        math.ceil(estimated_total / _SHARD_SHINGLES),
        default_task_count(df.sparkSession),
    )
    sharded_df = with_small_arrow_batches(df).mapInArrow(
        lambda batches: (
            _partition_shingles(num_shards, *chunk)
            for chunk in extract_shingles(batches)
        ),
        "shard long, own array<int>, holders array<long>, shared array<int>",
    )
    partial_counts_df = sharded_df.groupBy("shard").applyInArrow(
        lambda packets: _count_unique_by_owner(num_shards, packets),
        "shard long, ids array<long>, counts array<int>",
    )
    return partial_counts_df.groupBy("shard").applyInArrow(
        _sum_unique_counts, "holder long, n_unique long"
    )


def hash_threshold(fraction: float) -> int:
    """Return the inclusive upper bound of the lowest ``fraction`` of signed 64-bit hashes."""
    return int(fraction * 2**64) - 2**63 - 1


def count_unique_in_texts(docs: DataFrame, width: int, fraction: float) -> DataFrame:
    """Return ``n_unique`` per ``doc_id``, a lower bound on its shingles found in no other row.

    Only shingles up to the :func:`hash_threshold` of ``fraction`` are counted, across all
    documents. Null and duplicate ids are omitted from the result.
    """
    max_hash = hash_threshold(fraction)

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for chunk in rebatch_by_text_size(batches, _PACKET_TEXT_BYTES):
            sampled_shingles, doc_ids = [], []
            for batch in rebatch_by_text_size([chunk]):
                shingles, sizes = compute_shingle_sets(batch["text"], width)
                text_idx = np.arange(len(sizes)).repeat(sizes)
                is_sampled = shingles <= max_hash
                sampled_shingles.append(shingles[is_sampled])
                doc_ids.append(batch["doc_id"].take(text_idx[is_sampled]))
            yield np.concatenate(sampled_shingles), pa.concat_arrays(doc_ids)

    text_bytes = docs.agg(coalesce_zero(F.sum(F.octet_length("text")))).first()[0]
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    totals = _count_unique_shingles(
        texts, extract_shingles, fraction * text_bytes / _BYTES_PER_WORD
    )
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    return totals.toDF("doc_id", "n_unique").join(duplicate_ids, "doc_id", "left_anti")


def count_unique_in_sets(nodes: DataFrame, total_size: int) -> DataFrame:
    """Return ``n_unique`` per ``node``, a close lower bound on the ``shingles`` unique to it."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in bounded_slices(
                pc.list_value_length(batch["shingles"]), _SHARD_SHINGLES
            ):
                sets = batch["shingles"][row_slice]
                ids = batch["node"][row_slice]
                yield flatten_lists(sets), ids.take(owners(sets))

    totals = _count_unique_shingles(
        nodes.select("node", "shingles"), extract_shingles, total_size
    )
    return totals.toDF("node", "n_unique")
