"""Cross-run nearest-neighbour search, using branch and bound over k-means clusters (nodes).

Each sample is assigned to the nearest of a bounded number of centres. A greedy first pass searches
a sample's nearest nodes to get an upper bound on the distance to its k-th neighbour. A second pass
probes every other node whose boundary is within a fraction of that bound.

Only centre fitting uses a subsample, of at most ``MAX_FIT_SAMPLES``; all samples are indexed and
searched. Every task has a copy of the centres, so a profile is shuffled only to the nodes that it
probes. Nodes grow with the warehouse, so they are compared in tiles of bounded size.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.analysis.profiles import pairwise_squared_distances
from exprlake.functions.arrays import as_matrix
from exprlake.session import write_and_count, write_through
from exprlake.skew import TileInput, compare_in_tiles, top_n_per_group
from exprlake.sources.tables import SAMPLE_KEY

MAX_FIT_SAMPLES = 16_384
MAX_NODES = 256

_TILE_ROWS = 65_536
_BLOCK_QUERIES = 256
_BLOCK_TARGETS = 1024
_KMEANS_ITERATIONS = 5
_ROUNDING_TOLERANCE = 1e-9

_MATCH_SCHEMA = "run_id string, sample_id string, other_run_id string, other_sample_id string, distance double"


def _refine_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Run a few k-means iterations and return the updated centres, dropping empty clusters."""
    for _ in range(_KMEANS_ITERATIONS):
        assignments = pairwise_squared_distances(points, centres).argmin(axis=1)
        centres = np.array(
            [
                points[assignments == node].mean(axis=0)
                for node in np.unique(assignments)
            ]
        )
    return centres


def _fit_hierarchical_centres(
    points: np.ndarray, num_centres: int, branches: int
) -> np.ndarray:
    """Fit about ``num_centres`` centres by hierarchical k-means.

    Each split produces at most ``branches`` clusters. ``points`` must be in random order.
    """
    centres = _refine_centres(points, points[: min(num_centres, branches)])
    assignments = pairwise_squared_distances(points, centres).argmin(axis=1)
    clusters = [points[assignments == node] for node in np.unique(assignments)]
    if num_centres <= branches or len(clusters) == 1:
        return centres
    centre_counts = (
        max(1, round(num_centres * len(cluster) / len(points))) for cluster in clusters
    )
    return np.vstack(
        [
            _fit_hierarchical_centres(cluster, k, branches)
            for cluster, k in zip(clusters, centre_counts)
        ]
    )


def _routed(
    samples: DataFrame,
    centres: np.ndarray,
    select_nodes: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
) -> DataFrame:
    """Return one row per sample and ``node`` chosen by ``select_nodes``.

    ``select_nodes`` takes a batch and its squared distances to all centres, and returns a mask.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_TARGETS):
                block = batch.slice(start, _BLOCK_TARGETS)
                sq_distances = pairwise_squared_distances(
                    as_matrix(block["profile"]), centres
                )
                rows, nodes = np.nonzero(select_nodes(block, sq_distances))
                yield block.take(rows).append_column("node", pa.array(nodes))

    return samples.mapInArrow(route_batches, f"{samples.schema.toDDL()}, node long")


def _mask_k_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    """Return a boolean mask of the ``k`` smallest finite values in each row."""
    remaining = distances.copy()
    rows = np.arange(len(distances))
    for _ in range(min(k, distances.shape[1])):
        remaining[rows, remaining.argmin(axis=1)] = np.inf
    return remaining != distances


def _find_nearest_pairs(
    queries: np.ndarray,
    query_runs: np.ndarray,
    bounds: np.ndarray,
    augmented_targets: np.ndarray,
    target_runs: np.ndarray,
    limit: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, target) indices for each query's ``limit`` nearest targets in other runs.

    Only targets within the query's bound are considered. Each row of ``augmented_targets`` is
    ``[-2 * profile, squared norm]``, so its dot product with ``[query, 1]`` is the squared distance
    minus the query's squared norm.
    """
    thresholds = bounds**2 - (queries**2).sum(axis=1) + _ROUNDING_TOLERANCE
    queries = np.column_stack([queries, np.ones(len(queries))])
    rows = np.empty(0, int)
    columns = np.empty(0, int)
    scores = np.empty(0)
    for start in range(0, len(augmented_targets), _BLOCK_TARGETS):
        block = slice(start, start + _BLOCK_TARGETS)
        block_scores = queries @ augmented_targets[block].T
        if np.isinf(thresholds).any() and block_scores.shape[1] >= limit:
            block_scores[query_runs[:, None] == target_runs[block]] = np.nan
            thresholds = np.fmin(
                thresholds, np.partition(block_scores, limit - 1, axis=1)[:, limit - 1]
            )
        row, column = np.divmod(
            np.flatnonzero(block_scores <= thresholds[:, None]), block_scores.shape[1]
        )
        is_other_run = query_runs[row] != target_runs[block][column]
        row = row[is_other_run]
        column = column[is_other_run]
        rows = np.append(rows, row)
        columns = np.append(columns, start + column)
        scores = np.append(scores, block_scores[row, column])

        order = np.lexsort((scores, rows))
        rank = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        kth_idx = order[rank == limit - 1]
        top_k_idx = order[rank < limit]
        thresholds[rows[kth_idx]] = scores[kth_idx]
        rows = rows[top_k_idx]
        columns = columns[top_k_idx]
        scores = scores[top_k_idx]
    return rows, columns


def _find_nearest_per_tile(
    queries: DataFrame, targets: DataFrame, limit: int
) -> DataFrame:
    """Find each query's nearest targets within its ``bound``, in each tile of its ``node``."""

    def match_tile(queries: pa.Table, targets: pa.Table) -> pa.Table:
        targets = targets.sort_by([(name, "ascending") for name in SAMPLE_KEY])
        query_points = as_matrix(queries["profile"])
        target_points = as_matrix(targets["profile"])
        run_ids = pc.unique(queries["run_id"])
        query_runs, target_runs = (
            np.asarray(pc.index_in(table["run_id"], run_ids).fill_null(-1))
            for table in (queries, targets)
        )
        augmented_targets = np.column_stack(
            [-2 * target_points, (target_points**2).sum(axis=1)]
        )
        bounds, matches = np.asarray(queries["bound"]), []
        for start in range(0, len(query_points), _BLOCK_QUERIES):
            block = slice(start, start + _BLOCK_QUERIES)
            query_idx, target_idx = _find_nearest_pairs(
                query_points[block],
                query_runs[block],
                bounds[block],
                augmented_targets,
                target_runs,
                limit,
            )
            distances = np.linalg.norm(
                query_points[start + query_idx] - target_points[target_idx], axis=1
            )
            matches.append((start + query_idx, target_idx, distances))
        rows, columns, distances = map(np.concatenate, zip(*matches))
        return pa.table(
            {
                **{name: queries[name].take(rows) for name in SAMPLE_KEY},
                **{f"other_{name}": targets[name].take(columns) for name in SAMPLE_KEY},
                "distance": distances,
            }
        )

    tile_inputs = (
        TileInput(df, SAMPLE_KEY, F.lit(1 / _TILE_ROWS)) for df in (queries, targets)
    )
    return compare_in_tiles("node", *tile_inputs, match_tile, _MATCH_SCHEMA)


def find_similar_samples(
    profiles: DataFrame,
    limit: int = 5,
    slack: float = 0.3,
    leaf: int = 512,
    branches: int = 64,
) -> DataFrame:
    """Find each sample's ``limit`` approximate nearest neighbours in other runs.

    Reported distances are exact. A node is probed if its boundary with the sample's own node is
    within ``slack`` times the sample's distance bound, so ``slack=1`` gives an exact search. In high
    dimensions a neighbour rarely lies directly across the boundary, so a small slack costs little
    recall. Each node holds about ``leaf / 2`` samples until ``MAX_NODES`` is reached. A sample gets
    fewer than ``limit`` rows only if the other runs contain fewer samples than that.
    """
    profiles = profiles.select(*SAMPLE_KEY, "profile")
    # Cap duplicate profiles so that ``limit`` remain outside any one run. The rest would only tie.
    capped_per_run = top_n_per_group(
        profiles, ["profile", "run_id"], ["sample_id"], limit
    )
    targets, num_targets = write_and_count(
        top_n_per_group(capped_per_run, ["profile"], SAMPLE_KEY, 2 * limit).drop("rank")
    )

    def select_top_matches(matches: DataFrame) -> DataFrame:
        ranked = top_n_per_group(
            matches, SAMPLE_KEY, ["distance", "other_run_id", "other_sample_id"], limit
        )
        return ranked.select(
            *SAMPLE_KEY, "rank", "other_run_id", "other_sample_id", "distance"
        )

    if not num_targets:
        return select_top_matches(
            profiles.sparkSession.createDataFrame([], _MATCH_SCHEMA)
        )
    sampled_rows = (
        targets.orderBy(F.xxhash64(*SAMPLE_KEY))
        .limit(MAX_FIT_SAMPLES)
        .select("profile")
        .collect()
    )
    points = np.array([row.profile for row in sampled_rows])
    num_centres = min(math.ceil(2 * num_targets / max(leaf, 2 * limit)), MAX_NODES)
    centres = _refine_centres(
        points, _fit_hierarchical_centres(points, num_centres, branches)
    )
    centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
    indexed_targets = write_through(
        _routed(
            targets, centres, lambda _, sq_distances: _mask_k_smallest(sq_distances, 1)
        )
    )

    # Queries skip nodes that contain only their own run, so every probed node has a candidate.
    is_empty = np.ones(len(centres), bool)
    sole_run_ids = [None] * len(centres)
    for node, min_run, max_run in (
        indexed_targets.groupBy("node").agg(F.min("run_id"), F.max("run_id")).collect()
    ):
        is_empty[node], sole_run_ids[node] = False, (
            min_run if min_run == max_run else None
        )

    def mask_ineligible_nodes(
        queries: pa.RecordBatch, sq_distances: np.ndarray
    ) -> np.ndarray:
        encoded_runs = pc.dictionary_encode(queries["run_id"])
        sole_run_idx = pc.index_in(
            pa.array(sole_run_ids, encoded_runs.dictionary.type),
            encoded_runs.dictionary,
        )
        is_own_run = np.asarray(encoded_runs.indices)[:, None] == np.asarray(
            sole_run_idx.fill_null(-1)
        )
        return np.where(is_empty | is_own_run, np.inf, sq_distances)

    def select_nearest_nodes(
        queries: pa.RecordBatch, sq_distances: np.ndarray
    ) -> np.ndarray:
        return _mask_k_smallest(mask_ineligible_nodes(queries, sq_distances), limit)

    def select_additional_nodes(
        queries: pa.RecordBatch, sq_distances: np.ndarray
    ) -> np.ndarray:
        margin = (
            2
            * slack
            * np.asarray(queries["bound"])[:, None]
            * centre_distances[sq_distances.argmin(axis=1)]
        )
        masked_distances = mask_ineligible_nodes(queries, sq_distances)
        within_margin = (
            masked_distances - sq_distances.min(axis=1, keepdims=True)
            <= margin + _ROUNDING_TOLERANCE
        )
        return within_margin & ~_mask_k_smallest(masked_distances, limit)

    unbounded_queries = _routed(
        profiles.withColumn("bound", F.lit(math.inf)), centres, select_nearest_nodes
    )
    greedy_matches = write_through(
        select_top_matches(
            _find_nearest_per_tile(unbounded_queries, indexed_targets, limit)
        ).drop("rank")
    )
    bounds = greedy_matches.groupBy(*SAMPLE_KEY).agg(F.max("distance").alias("bound"))
    bounded_queries = _routed(
        write_through(profiles.join(bounds, list(SAMPLE_KEY))),
        centres,
        select_additional_nodes,
    )
    candidates = _find_nearest_per_tile(
        bounded_queries, indexed_targets, limit
    ).unionByName(greedy_matches)
    return select_top_matches(candidates.repartition(*SAMPLE_KEY).distinct())
