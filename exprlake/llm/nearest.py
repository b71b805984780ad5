"""Approximate nearest neighbour search under Euclidean distance, using multi-probe LSH.

Each vector is hashed to one bucket per table, and buckets are partitioned into cells. An initial
scouting pass probes a few buckets to get an upper bound on the distance to a query's k-th
neighbour. The main pass then probes buckets across all tables, most likely first, until a point at
that distance would be found with the target probability. If the probe budget cannot reach that
probability, the query falls back to a full scan.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import as_matrix, flatten_lists, owners
from exprlake.llm.sampling import bounded_sample
from exprlake.llm.stable_hashing import HashFamily
from exprlake.llm.words import to_list_array
from exprlake.session import write_through
from exprlake.skew import TileInput, compare_in_tiles, top_n_per_group

_CELL_VECTORS = 2048
_TILE_QUERIES = 1024
_PAIRS_PER_BATCH = 8192
_MATCH_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for finding ``k`` neighbours, each with target probability ``success``.

    The only fitted parameter is the LSH bucket width: ``width_ratio`` times the median distance
    from ``pilot_size`` sampled vectors to their k-th neighbour. Probe limits are per table.
    """

    k: int = 10
    success: float = 0.97
    tables: int = 3
    functions: int = 12
    width_ratio: float = 4.0
    scout_probes: int = 24
    max_probes: int = 1024
    pilot_size: int = 64
    seed: int = 0


def _prepare_vectors(embeddings: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the valid rows (``vec_id``, zero-padded ``vector``), their count and the dimension."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    valid_df = embeddings.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    count, dim = valid_df.agg(
        F.count("*"), F.coalesce(F.max(F.size(vector)), F.lit(1))
    ).first()
    zero = F.lit(0).cast(embeddings.select(vector).schema[0].dataType.elementType)
    padded = F.concat(vector, F.array_repeat(zero, dim - F.size(vector)))
    return (
        valid_df.select(F.col("vec_id").cast("long"), padded.alias("vector")),
        count,
        dim,
    )


def _to_ids_and_matrix(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(rows["vec_id"]), as_matrix(rows["vector"]).astype(np.float64)


def _select_top_k(
    k: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    order = np.lexsort((vec_ids, scores, query_ids))
    rank = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    matches = pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
    return matches.take(order[rank < k])


def _shortlist_candidates(
    k: int, queries: tuple, points: tuple, radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Prune pairs by matrix product, allowing for rounding, and compute the rest's exact distances."""
    (query_ids, a), (vec_ids, b) = queries, points
    sq_norm_sums = np.square(a).sum(axis=1)[:, None] + np.square(b).sum(axis=1)
    is_not_self = query_ids[:, None] != vec_ids
    sq_distances = np.where(is_not_self, sq_norm_sums - 2 * a @ b.T, np.inf)
    tolerance = 1e-11 * sq_norm_sums
    bound = np.square(radii)
    if len(b) > k:
        bound = np.minimum(
            bound, np.partition(sq_distances + tolerance, k - 1, axis=1)[:, k - 1]
        )
    i, j = np.nonzero(is_not_self & ~(sq_distances - tolerance > bound[:, None]))
    scores = np.empty(len(i))
    for start in range(0, len(i), _PAIRS_PER_BATCH):
        chunk = slice(start, start + _PAIRS_PER_BATCH)
        scores[chunk] = np.sqrt(np.square(a[i[chunk]] - b[j[chunk]]).sum(axis=1))
    return query_ids[i], vec_ids[j], scores


def _rerank_tile(k: int, probes: pa.Table, entries: pa.Table) -> pa.Table:
    """Return each query's ``k`` nearest entries within the buckets it probes."""
    dedup_keys = np.column_stack(
        [entries[name] for name in ("bucket", "vec_id", "vector_hash")]
    )
    entries = entries.take(np.unique(dedup_keys, axis=0, return_index=True)[1])
    bucket_ids, starts, sizes = np.unique(
        entries["bucket"], return_index=True, return_counts=True
    )

    probed_buckets = flatten_lists(probes["buckets"])
    query_indices = owners(probes["buckets"])
    is_in_tile = np.isin(probed_buckets, bucket_ids)
    probe_mask = np.zeros((len(bucket_ids), len(probes)), bool)
    probe_mask[
        np.searchsorted(bucket_ids, probed_buckets[is_in_tile]),
        query_indices[is_in_tile],
    ] = True
    probe_mask[:, np.asarray(pc.list_value_length(probes["buckets"])) == 0] = True

    queries = _to_ids_and_matrix(probes)
    points = _to_ids_and_matrix(entries)
    radii = np.asarray(probes["radius"])
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for bucket in np.flatnonzero(probe_mask.any(axis=1)):
        query_mask, bucket_slice = probe_mask[bucket], slice(
            starts[bucket], starts[bucket] + sizes[bucket]
        )
        bucket_inputs = [x[query_mask] for x in queries], [
            x[bucket_slice] for x in points
        ]
        candidates.append(_shortlist_candidates(k, *bucket_inputs, radii[query_mask]))
    return _select_top_k(k, *map(np.concatenate, zip(*candidates)))


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(matches.distinct(), ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _brute_force_search(vectors: DataFrame, sample: DataFrame, k: int) -> DataFrame:
    """Find the exact neighbours of a bounded sample in one pass, without shuffling the vectors."""
    queries = sample.toArrow()

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch) if len(queries) else 0, _CELL_VECTORS):
                points = _to_ids_and_matrix(batch.slice(start, _CELL_VECTORS))
                radii = np.array([np.inf])
                yield from _select_top_k(
                    k,
                    *_shortlist_candidates(
                        k, _to_ids_and_matrix(queries), points, radii
                    ),
                ).to_batches()

    return _merge_top_k(vectors.mapInArrow(scan_batches, _MATCH_SCHEMA), k)


@dataclass(frozen=True)
class _IndexLayout:
    """Index parameters: hash family, ``cells`` per table and median k-th neighbour ``radius``."""

    search: SearchConfig
    family: HashFamily
    cells: int
    radius: float

    @classmethod
    def fit(
        cls, vectors: DataFrame, count: int, length: int, config: SearchConfig
    ) -> Self:
        pilot_sample = bounded_sample(
            vectors, count, config.pilot_size, ["vec_id", "vector"]
        )
        radii = (
            _brute_force_search(vectors, pilot_sample, config.k)
            .groupBy("query_id")
            .agg(F.max("score").alias("far"))
        )
        radii = radii.where((radii.far > 0) & (radii.far < math.inf))
        radius = radii.agg(F.median("far")).first()[0] or 1.0
        width = config.width_ratio * radius
        family = HashFamily.draw(
            length, config.tables, config.functions, width, config.seed
        )
        return cls(config, family, max(math.ceil(count / _CELL_VECTORS), 1), radius)

    def _cell(self, table: np.ndarray | int, bucket: np.ndarray) -> np.ndarray:
        return table * self.cells + (bucket >> 16) % self.cells

    def entries(
        self, tables: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each vector with its bucket and cell, once for each of the first ``tables`` tables."""
        for batch in filter(len, batches):
            for table, bucket in enumerate(
                self.family.buckets(_to_ids_and_matrix(batch)[1]).T[:tables]
            ):
                bucketed = batch.append_column("bucket", pa.array(bucket))
                yield bucketed.append_column(
                    "cell", pa.array(self._cell(table, bucket))
                )

    def _route(self, vector: np.ndarray, radius: float, scouting: bool) -> tuple:
        """Return the cells a query probes and its buckets in each. An empty list means all buckets."""
        if scouting:
            probes = self.family.probes(vector, self.radius, self.search.scout_probes)
            selected = probes.tables == 0
        else:
            probes = self.family.probes(vector, radius, self.search.max_probes)
            if probes.success[-1] < self.search.success:
                zero_sizes = np.zeros(self.cells, np.int64)
                return np.arange(self.cells), to_list_array(zero_sizes[:0], zero_sizes)
            selected = slice(np.argmax(probes.success >= self.search.success) + 1)
        probe_cells = self._cell(probes.tables[selected], probes.buckets[selected])
        cells, sizes = np.unique(probe_cells, return_counts=True)
        return cells, to_list_array(
            probes.buckets[selected][np.argsort(probe_cells)], sizes
        )

    def probes(
        self, scouting: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query once per cell it probes."""
        for batch in filter(len, batches):
            for row_index, query in enumerate(
                zip(_to_ids_and_matrix(batch)[1], batch["radius"].to_pylist())
            ):
                cells, buckets = self._route(*query, scouting)
                replicated = batch.take(np.full(len(cells), row_index))
                replicated = replicated.append_column("buckets", buckets)
                yield replicated.append_column("cell", pa.array(cells))


def _probe_buckets(
    vectors: DataFrame, queries: DataFrame, layout: _IndexLayout, scouting: bool
) -> DataFrame:
    """Search each query's buckets within its ``radius``. Skewed cells are split into tiles."""

    def assign_cells(rows: DataFrame, map_batches, extra_schema: str) -> DataFrame:
        return rows.mapInArrow(
            map_batches, f"{rows.schema.toDDL()}, {extra_schema}, cell long"
        )

    tables = 1 if scouting else layout.search.tables
    vectors = vectors.withColumn("vector_hash", F.xxhash64("vector"))
    entries = assign_cells(vectors, partial(layout.entries, tables), "bucket long")
    probes = assign_cells(
        queries, partial(layout.probes, scouting), "buckets array<long>"
    )
    return compare_in_tiles(
        "cell",
        TileInput(write_through(probes), ["vec_id"], F.lit(1 / _TILE_QUERIES)),
        TileInput(entries, ["vec_id", "vector_hash"], F.lit(0.5 / _CELL_VECTORS)),
        partial(_rerank_tile, layout.search.k),
        _MATCH_SCHEMA,
    )


def find_nearest_neighbours(
    embeddings: DataFrame, is_query: Column, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the nearest neighbours of each row whose ``vec_id`` satisfies ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact distance as ``score``. Ties
    are broken by the smaller id and self-matches are excluded. Every query gets ``k`` rows, or all
    candidates if there are fewer.

    Rows are skipped if their id is null, or if their ``embedding`` is null, all zeros or has a null
    or non-finite component. Shorter vectors are zero-padded. Duplicate rows count once, and queries
    with the same id share one result list. Other columns are ignored; empty input gives empty output.
    """
    vectors, count, dim = _prepare_vectors(embeddings)
    layout = _IndexLayout.fit(vectors, count, dim, config)
    queries = write_through(vectors.where(is_query).distinct())

    infinite_radius = F.lit(math.inf)
    initial_matches = _probe_buckets(
        vectors, queries.withColumn("radius", infinite_radius), layout, scouting=True
    )
    initial_matches = write_through(_merge_top_k(initial_matches, config.k))
    kth_distances = initial_matches.where(F.col("rank") == config.k).selectExpr(
        "query_id AS vec_id", "score"
    )
    bounded_queries = queries.join(kth_distances, "vec_id", "left")
    bounded_queries = bounded_queries.select(
        "vec_id", "vector", F.coalesce("score", infinite_radius).alias("radius")
    )
    matches = _probe_buckets(vectors, bounded_queries, layout, scouting=False)
    return _merge_top_k(matches.unionByName(initial_matches.drop("rank")), config.k)


def measure_recall(
    embeddings: DataFrame, neighbours: DataFrame, k: int = 10, sample_size: int = 1000
) -> float:
    """Estimate recall@k of ``neighbours`` against a brute-force search on a sample of its queries."""
    vectors, _, _ = _prepare_vectors(embeddings)
    queries = vectors.join(
        neighbours.selectExpr("query_id AS vec_id"), "vec_id", "left_semi"
    )
    sample = bounded_sample(queries, queries.count(), sample_size, ["vec_id", "vector"])
    hits = neighbours.select("query_id", "vec_id", F.lit(1).alias("hit"))
    ground_truth = _brute_force_search(vectors, sample, k).join(
        hits, ["query_id", "vec_id"], "left"
    )
    recall = ground_truth.agg(F.try_divide(F.count("hit"), F.count("*"))).first()[0]
    return 1.0 if recall is None else recall
