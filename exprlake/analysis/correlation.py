"""Exact top-k search for each sample's most correlated partners within its run.

A run's samples are hash-partitioned into a few panels of bounded size. Each task compares a pair of
panels (a tile) block by block, and keeps only the top partners of each sample. As a result, the
full set of pairs is never materialised, no run has to fit in a single task, and a sample is
replicated once per panel instead of once per block.
"""

from itertools import combinations_with_replacement, product
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import to_dense_log_cpm, flatten_lists
from exprlake.operators.vectors import TIE_DECIMALS, content_digest, sample_vectors
from exprlake.session import checkpoint
from exprlake.skew import LookupTable, salted_join, top_n_per_group
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY

MIN_SHARED_GENES = 3
_BLOCK_CELLS = 2_000_000
_PANEL_CELLS = 6_000_000

# Fixed overhead per sample, in cells, so that samples with few genes still count toward panel size.
_SAMPLE_OVERHEAD_CELLS = 20

# Split a run into up to this many panels for parallelism; add more only to limit memory use.
_PARALLEL_PANELS = 4

# Sentinel that ranks below every valid correlation.
_MISSING_SCORE = -2.0

# Below this fraction of its sum of squares, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _to_centred_matrix(block: pa.Table, genes: np.ndarray) -> np.ndarray:
    """Return a block as a row-centred samples-by-genes matrix, with NaN for missing cells."""
    matrix = to_dense_log_cpm(block, genes)
    return matrix - np.nanmean(matrix, axis=1, keepdims=True)


def _correlate_two_pass(sample: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute correlations centred on each pair's shared genes; NaN if either side is constant."""
    x, y = sample + 0 * others, others + 0 * sample
    x, y = (side - np.nanmin(side, axis=1, keepdims=True) for side in (x, y))
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True)) for side in (x, y)
    )
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _correlate_blocks(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return shared gene counts and correlations over those genes; NaN where undefined."""
    mask_x = np.isfinite(left).astype(float)
    mask_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    num_shared = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    squares_x = (x * x) @ mask_y
    squares_y = mask_x @ (y * y)
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = squares_x - sum_x**2 / num_shared
        sq_dev_y = squares_y - sum_y**2 / num_shared
        correlation = (x @ y - sum_x * sum_y / num_shared) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        unstable = (sq_dev_x <= _CANCELLATION_THRESHOLD * squares_x) | (
            sq_dev_y <= _CANCELLATION_THRESHOLD * squares_y
        )
        unstable &= num_shared >= MIN_SHARED_GENES
        for row in np.flatnonzero(unstable.any(axis=1)):
            correlation[row, unstable[row]] = _correlate_two_pass(
                left[row], right[unstable[row]]
            )
    correlation[num_shared < MIN_SHARED_GENES] = np.nan
    return num_shared.astype(np.int64), correlation.clip(-1, 1)


class _SampleBlock:
    """A subset of a tile's ``rows``, sorted by sample id, with their running top-k partners."""

    def __init__(self, tile: pa.Table, rows: np.ndarray, genes: np.ndarray, limit: int):
        self.tile = tile
        self.rows = rows
        self.genes = genes
        self.best = {
            "score": np.full((len(rows), limit), _MISSING_SCORE),
            "other": np.zeros((len(rows), limit), np.int64),
            "shared_genes": np.zeros((len(rows), limit), np.int64),
            "correlation": np.zeros((len(rows), limit)),
        }
        # With no missing cells, a correlation is the dot product of two centred unit vectors.
        self.units, vectors = None, tile.take(rows)
        if len(flatten_lists(vectors["genes"])) == len(rows) * len(genes):
            matrix = to_dense_log_cpm(vectors, genes)
            matrix -= matrix.min(axis=1, keepdims=True)
            matrix -= matrix.mean(axis=1, keepdims=True)
            with np.errstate(invalid="ignore"):
                self.units = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def correlate(self, other: Self) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise shared gene counts and correlations between this block and ``other``."""
        if self.units is None or other.units is None:
            matrices = (
                _to_centred_matrix(self.tile.take(block.rows), self.genes)
                for block in (self, other)
            )
            return _correlate_blocks(*matrices)
        correlation = self.units @ other.units.T
        return np.broadcast_to(len(self.genes), correlation.shape), correlation

    def offer(
        self,
        other_rows: np.ndarray,
        num_shared: np.ndarray,
        correlation: np.ndarray,
        id_ranks: np.ndarray,
    ) -> None:
        """Merge ``other_rows`` into each sample's top-k partners, breaking ties by ``id_ranks``."""
        limit = self.best["score"].shape[1]
        max_correlation = np.fmax.reduce(correlation, axis=1)
        rows = np.flatnonzero(
            max_correlation.round(TIE_DECIMALS) >= self.best["score"][:, -1]
        )
        scores = np.fmax(correlation[rows].round(TIE_DECIMALS), _MISSING_SCORE)
        candidates = {name: [values[rows]] for name, values in self.best.items()}
        for _ in range(min(limit, len(other_rows))):
            columns = scores.argmax(axis=1)
            candidates["score"].append(scores[np.arange(len(rows)), columns])
            candidates["other"].append(other_rows[columns])
            candidates["shared_genes"].append(num_shared[rows, columns])
            candidates["correlation"].append(correlation[rows, columns].clip(-1, 1))
            scores[np.arange(len(rows)), columns] = _MISSING_SCORE
        candidates = {
            name: np.column_stack(values) for name, values in candidates.items()
        }
        order = np.lexsort((id_ranks[candidates["other"]], -candidates["score"]))[
            :, :limit
        ]
        for name, values in candidates.items():
            self.best[name][rows] = np.take_along_axis(values, order, axis=1)

    def partners(self) -> pa.Table:
        """Return one row per (sample, partner) pair."""
        rows, columns = np.nonzero(self.best["score"] > _MISSING_SCORE)
        matches = {name: values[rows, columns] for name, values in self.best.items()}
        ids = {name: self.tile[name].take(self.rows[rows]) for name in SAMPLE_KEY}
        ids["other_sample_id"] = self.tile["sample_id"].take(matches.pop("other"))
        return pa.table(ids | matches)


def _search_tile(tile: pa.Table, limit: int, block_samples: int) -> pa.Table:
    """Find each sample's top partners in the other panel, or in its own for a single-panel tile."""
    tile = tile.combine_chunks()
    genes = np.sort(pc.unique(pc.list_flatten(tile["genes"])))
    id_order = np.asarray(pc.sort_indices(tile["sample_id"]), np.int64)
    id_ranks = np.argsort(id_order)
    block_size = min(block_samples, ceil(_BLOCK_CELLS / len(genes)))
    has_missing_genes = np.asarray(pc.list_value_length(tile["genes"])) < len(genes)

    def build_blocks(panel_column: str) -> list[_SampleBlock]:
        rows = np.flatnonzero(pc.equal(tile["panel"], tile[panel_column]))
        rows = rows[np.argsort(has_missing_genes[rows], kind="stable")]
        chunks = (
            rows[start : start + block_size]
            for start in range(0, len(rows), block_size)
        )
        return [
            _SampleBlock(tile, id_order[np.sort(id_ranks[chunk])], genes, limit)
            for chunk in chunks
        ]

    is_diagonal = tile["low"][0] == tile["high"][0]
    low_blocks = build_blocks("low")
    high_blocks = [] if is_diagonal else build_blocks("high")
    for left, right in (
        combinations_with_replacement(low_blocks, 2)
        if is_diagonal
        else product(low_blocks, high_blocks)
    ):
        num_shared, correlation = left.correlate(right)
        if left is right:
            np.fill_diagonal(correlation, np.nan)
        else:
            right.offer(left.rows, num_shared.T, correlation.T, id_ranks)
        left.offer(right.rows, num_shared, correlation, id_ranks)
    return pa.concat_tables(block.partners() for block in low_blocks + high_blocks)


def _find_top_partners(vectors: DataFrame, limit: int, block_samples: int) -> DataFrame:
    """Find top partners by searching each pair of a run's panels once, in both directions."""
    panels_for_memory = F.ceil(
        F.sum(F.size("genes") + _SAMPLE_OVERHEAD_CELLS) / _PANEL_CELLS
    )
    panels_for_parallelism = F.least(
        F.ceil(F.count("*") / block_samples), F.lit(_PARALLEL_PANELS)
    )
    panel_counts = vectors.groupBy("run_id").agg(
        F.greatest(panels_for_memory, panels_for_parallelism).alias("panels")
    )
    tiles = (
        LookupTable(panel_counts.where("panels > 1"), RUN_KEY)
        .join(vectors, "left", ["sample_id"])
        .fillna({"panels": 1})
        .withColumn("panel", F.pmod(F.xxhash64("sample_id"), "panels"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("panels") - 1)))
        .withColumns(
            {"low": F.least("panel", "other"), "high": F.greatest("panel", "other")}
        )
    )
    partners = tiles.groupBy("run_id", "low", "high").applyInArrow(
        lambda tile: _search_tile(tile, limit, block_samples),
        "run_id string, sample_id string, other_sample_id string, score double, "
        "shared_genes long, correlation double",
    )
    return top_n_per_group(
        partners, SAMPLE_KEY, [F.desc("score"), "other_sample_id"], limit
    )


def _find_excess_duplicates(vectors: DataFrame, max_copies: int) -> LookupTable:
    """Find each run's identical samples beyond the first ``max_copies``.

    ``stand_in`` is the id of the last retained copy, which represents them in the search.
    """
    # Only hash samples whose total occurs often enough for them to be excess duplicates.
    frequent_totals = (
        vectors.groupBy("run_id", "total").count().where(F.col("count") > max_copies)
    )
    candidates = LookupTable(frequent_totals, ["run_id", "total"]).pick(
        vectors, "sample_id"
    )
    candidates = candidates.select(*SAMPLE_KEY, content_digest().alias("digest"))

    dedup_key = ["run_id", "digest"]
    last_retained = top_n_per_group(
        candidates, dedup_key, ["sample_id"], max_copies
    ).where(F.col("rank") == max_copies)
    duplicates = salted_join(
        candidates,
        last_retained.withColumnRenamed("sample_id", "stand_in"),
        dedup_key,
        ["sample_id"],
    )
    return LookupTable(
        duplicates.where("sample_id > stand_in").select(*SAMPLE_KEY, "stand_in"),
        SAMPLE_KEY,
    )


def best_correlated(
    facts: DataFrame, limit: int = 3, block_samples: int = 1024
) -> DataFrame:
    """Return each sample's top ``limit`` partners by Pearson correlation of log CPM.

    Only the first ``limit`` + 1 of a set of identical samples are searched. Later duplicates always
    rank behind those in the tie-break, and have the same partners as the last one searched.
    """
    is_eligible = (F.size("genes") >= MIN_SHARED_GENES) & (
        F.array_min("reads") < F.array_max("reads")
    )
    vectors = sample_vectors(facts).select(*SAMPLE_KEY, "genes", "reads", "total")
    vectors = checkpoint(vectors).where(is_eligible)
    excess_duplicates = _find_excess_duplicates(vectors, limit + 1)
    search_vectors = excess_duplicates.join(vectors, "left_anti")

    columns = (*SAMPLE_KEY, "rank", "other_sample_id", "shared_genes", "correlation")
    partners = _find_top_partners(search_vectors, limit, block_samples).select(*columns)
    if excess_duplicates.is_empty:
        return partners
    partners = checkpoint(partners)
    representative_partners = partners.withColumnRenamed("sample_id", "stand_in")
    duplicate_partners = salted_join(
        excess_duplicates.table,
        representative_partners,
        ["run_id", "stand_in"],
        ["sample_id"],
    )
    return partners.unionByName(duplicate_partners.select(*columns))
