"""Cuckoo filters (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014), sharded over a table.

A filter tests set membership using about three bytes per key. It has no false negatives, has a
false positive rate of about 1 in 10,000, and supports deletion.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake import skew
from exprlake.functions.numbers import coalesce_zero
from exprlake.session import write_with_metrics, write_through

SLOTS_PER_BUCKET = 4
MAX_LOAD_FACTOR = 0.9
MAX_BUCKETS = 1 << 16
_MAX_KICKS = 500
_PROBES_PER_TILE = 500_000


class CuckooFilter:
    """Cuckoo filter for 64-bit hashes, with four 16-bit fingerprints per bucket.

    ``buckets`` must be a power of two. Fingerprints that cannot be placed in a slot overflow to a
    stash, so insertion never fails.
    """

    def __init__(self, buckets: int, content: bytes = b""):
        table_bytes = 2 * SLOTS_PER_BUCKET * buckets
        content = content or bytes(table_bytes)
        self._slots = (
            np.frombuffer(content[:table_bytes], "<u2")
            .reshape(buckets, SLOTS_PER_BUCKET)
            .copy()
        )
        self._stash = np.frombuffer(content[table_bytes:], "<i8").tolist()

    def to_bytes(self) -> bytes:
        """Serialize the filter. Pass the result as ``content`` to restore it."""
        return self._slots.tobytes() + np.array(self._stash, "<i8").tobytes()

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 16) % len(self._slots), np.maximum(hashes & 0xFFFF, 1)

    def _other(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return bucket ^ ((fingerprint * 0x5BD1E995 >> 8) % len(self._slots))

    def _stash_entries(self, bucket: np.ndarray, fingerprint: np.ndarray) -> np.ndarray:
        return np.minimum(bucket, self._other(bucket, fingerprint)) << 16 | fingerprint

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with rare false positives and no false negatives."""
        bucket, fingerprint = self._locate(hashes)
        slots = np.hstack(
            [self._slots[bucket], self._slots[self._other(bucket, fingerprint)]]
        )
        is_stashed = np.isin(self._stash_entries(bucket, fingerprint), self._stash)
        return (slots == fingerprint[:, None]).any(axis=1) | is_stashed

    def insert(self, hashes: np.ndarray) -> None:
        """Insert hashes. Each round adds one fingerprint per target bucket, evicting if full."""
        bucket, fingerprint = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_KICKS):
            if not len(fingerprint):
                return
            targets, first_idx = np.unique(bucket, return_index=True)
            is_free = self._slots[targets] == 0
            victim = rng.integers(SLOTS_PER_BUCKET, size=len(targets))
            slot = np.where(is_free.any(axis=1), is_free.argmax(axis=1), victim)
            fingerprint[first_idx], self._slots[targets, slot] = (
                self._slots[targets, slot],
                fingerprint[first_idx],
            )
            bucket = self._other(bucket, fingerprint)[fingerprint != 0]
            fingerprint = fingerprint[fingerprint != 0]
        self._stash += self._stash_entries(bucket, fingerprint).tolist()

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes, which must have been inserted previously."""
        bucket, fingerprint = self._locate(hashes)
        for _ in range(2 * SLOTS_PER_BUCKET):
            matches = self._slots[bucket] == fingerprint[:, None]
            match_idx = np.flatnonzero(matches.any(axis=1))
            match_idx = match_idx[np.unique(bucket[match_idx], return_index=True)[1]]
            self._slots[bucket[match_idx], matches[match_idx].argmax(axis=1)] = 0
            bucket = np.delete(self._other(bucket, fingerprint), match_idx)
            fingerprint = np.delete(fingerprint, match_idx)
        for entry in self._stash_entries(bucket, fingerprint).tolist():
            self._stash.remove(entry)


def _filter_probable_matches(
    rows: pa.Table | pa.RecordBatch, content_by_shard: Mapping[int, bytes], buckets: int
):
    shards = np.asarray(rows["shard"])
    hashes = np.asarray(rows["code"])
    is_probable_match = np.zeros(len(rows), bool)
    for shard, content in content_by_shard.items():
        in_shard = shards == shard
        is_probable_match[in_shard] = CuckooFilter(buckets, content).contains(
            hashes[in_shard]
        )
    return rows.filter(is_probable_match)


def _index_by_shard(table: pa.Table) -> dict[int, bytes]:
    return dict(zip(table["shard"].to_pylist(), table["content"].to_pylist()))


@dataclass(frozen=True)
class ShardedFilter:
    """Distributed cuckoo filter holding ``size`` keys.

    ``table`` has one row per ``shard``, with the serialized filter in ``content``.
    """

    table: DataFrame
    shards: int
    buckets: int
    size: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> Self:
        """Build a filter from distinct ``key`` values, sized for about twice as many keys."""
        required_buckets = max(math.ceil(2 * keys_df.count() / SLOTS_PER_BUCKET), 1)
        buckets = min(1 << (required_buckets - 1).bit_length(), MAX_BUCKETS)
        empty_df = keys_df.limit(0).select(
            F.lit(0).alias("shard"), F.lit(b"").alias("content")
        )
        empty_filter = cls(empty_df, math.ceil(required_buckets / buckets), buckets, 0)
        return empty_filter.changed(keys_df.select("key", F.lit(1).alias("change")))

    def has_room_for(self, n_keys: int) -> bool:
        """Return whether ``n_keys`` more keys fit without exceeding the maximum load factor."""
        return (
            self.size + n_keys
            <= MAX_LOAD_FACTOR * self.shards * self.buckets * SLOTS_PER_BUCKET
        )

    def _routed(self, rows: DataFrame) -> DataFrame:
        shard = F.pmod(F.hash("key"), self.shards)
        return rows.withColumns({"shard": shard, "code": F.xxhash64("key")})

    def changed(self, changes_df: DataFrame) -> Self:
        """Return a new filter with each ``key`` inserted (``change`` is 1) or deleted (-1)."""
        buckets = self.buckets

        def update_shard(
            shard_key: tuple, changes: pa.Table, existing: pa.Table
        ) -> pa.Table:
            hashes = np.asarray(changes["code"])
            change = np.asarray(changes["change"])
            shard_filter = CuckooFilter(buckets, *existing["content"].to_pylist())
            shard_filter.delete(hashes[change < 0])
            shard_filter.insert(np.sort(hashes[change > 0]))
            content = [shard_filter.to_bytes()]
            size_delta = [int(change.sum())]
            return pa.table(
                {"shard": pa.array(shard_key), "content": content, "growth": size_delta}
            )

        cogrouped = skew.cogroup(
            self._routed(changes_df).drop("key"), self.table, ["shard"]
        )
        updated_df = cogrouped.applyInArrow(
            update_shard, "shard int, content binary, growth long"
        )
        table, metrics = write_with_metrics(
            write_through, updated_df, growth=coalesce_zero(F.sum("growth"))
        )
        return replace(
            self, table=table.drop("growth"), size=self.size + metrics["growth"]
        )

    def screen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` is probably in the set, with no false negatives.

        The filters are broadcast if they fit within the broadcast limit. Otherwise the rows are
        shuffled by shard and probed in tiles of bounded size.
        """
        buckets = self.buckets
        columns = rows.columns
        schema = rows.schema.toDDL()
        if 2 * SLOTS_PER_BUCKET * self.buckets * self.shards <= skew.BROADCAST_BYTES:
            broadcast_filters = rows.sparkSession.sparkContext.broadcast(
                _index_by_shard(self.table.toArrow())
            )

            def filter_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return (
                    _filter_probable_matches(
                        b, broadcast_filters.value, buckets
                    ).select(columns)
                    for b in batches
                )

            return self._routed(rows).mapInArrow(filter_batches, schema)

        def filter_tile(probes: pa.Table, shard: pa.Table) -> pa.Table:
            return _filter_probable_matches(
                probes, _index_by_shard(shard), buckets
            ).select(columns)

        probes = skew.TileInput(
            self._routed(rows), columns, F.lit(1 / _PROBES_PER_TILE)
        )
        shards = skew.TileInput(self.table, ["shard"], F.lit(1))
        return skew.compare_in_tiles("shard", probes, shards, filter_tile, schema)
