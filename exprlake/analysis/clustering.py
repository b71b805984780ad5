"""K-means clustering of sample profiles that is deterministic regardless of partitioning.

Seeding uses k-means|| (Bahmani et al., VLDB 2012) with hash-based sampling. All restarts iterate
together, so they share each pass over the profiles.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.analysis.profiles import squared_distance, pairwise_squared_distances
from exprlake.functions.arrays import as_matrix
from exprlake.session import checkpoint
from exprlake.skew import top_n_per_group
from exprlake.sources.tables import SAMPLE_KEY

_SEEDING_PASSES = 5
_OVERSAMPLING_FACTOR = 2

# Sums use fixed-point integers in these units, so they do not depend on the order of addition.
_FITTING_UNIT = 2.0**-20
_FINAL_UNIT = 2.0**-48

# Cluster centres keyed by restart index.
_CentresByRestart = dict[int, np.ndarray]


class _ClusterStats(NamedTuple):
    """The weight and mean of each cluster, and the total squared distance to the centres."""

    weights: np.ndarray
    means: np.ndarray
    cost: float


def _summarise_per_restart(
    points: DataFrame, models: _CentresByRestart, summarise: Callable, schema: str
) -> DataFrame:
    """Apply ``summarise`` to each Arrow batch once per restart, and add a ``restart`` column."""

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for restart, centres in models.items():
                summary = pa.record_batch(summarise(batch, restart, centres))
                yield summary.add_column(
                    0, "restart", pa.array(np.full(len(summary), restart))
                )

    return points.mapInArrow(summarise_partition, f"restart long, {schema}")


def _sample_candidates(
    points: DataFrame, models: _CentresByRestart, count: int, seed: int
) -> _CentresByRestart:
    """Sample ``count`` more candidate centres for each restart.

    A profile's sampling weight is its frequency times its squared distance to the nearest centre.
    """

    def sample_batch(batch: pa.RecordBatch, restart: int, centres: np.ndarray) -> dict:
        weights = np.asarray(batch["count"], float)
        if len(centres):
            weights *= pairwise_squared_distances(
                as_matrix(batch["profile"]), centres
            ).min(axis=1)
        priority = weights / -np.log(as_matrix(batch["draws"])[:, restart])
        top_indices = np.argsort(-priority)[:count]
        return {
            "speed": priority[top_indices],
            "profile": batch["profile"].take(top_indices),
        }

    draws = (
        F.pmod(F.xxhash64(F.lit([seed, n]), "profile"), 2**52) + 0.5
        for n in range(len(models))
    )
    points = points.withColumn("draws", F.array(*(draw / 2**52 for draw in draws)))
    candidates = _summarise_per_restart(
        points, models, sample_batch, "speed double, profile array<double>"
    )
    sampled = top_n_per_group(
        candidates, ["restart"], [F.desc("speed"), "profile"], count
    ).toArrow()
    profiles = as_matrix(sampled["profile"])
    restarts = np.asarray(sampled["restart"])
    return {
        n: np.unique([*models[n], *profiles[restarts == n]], axis=0) for n in models
    }


def _compute_cluster_stats(
    points: DataFrame, models: _CentresByRestart
) -> dict[int, _ClusterStats]:
    """Assign profiles to their nearest centres and aggregate, in one pass for all restarts.

    Only a few values per centre and gene are collected to the driver.
    """

    def sum_by_cluster(
        batch: pa.RecordBatch, restart: int, centres: np.ndarray
    ) -> dict:
        profiles = as_matrix(batch["profile"])
        nearest = pairwise_squared_distances(profiles, centres).argmin(axis=1)
        sq_distances = np.square(profiles - centres[nearest]).sum(axis=1)
        fixed_point = np.rint(
            np.column_stack([np.ones(len(sq_distances)), sq_distances, profiles])
            / _FITTING_UNIT
        )
        sums = np.zeros((len(centres), fixed_point.shape[1]), np.int64)
        np.add.at(
            sums,
            nearest,
            fixed_point.astype(np.int64) * np.asarray(batch["count"])[:, None],
        )
        return {"entry": np.arange(sums.size), "units": sums.ravel()}

    partial_sums = _summarise_per_restart(
        points, models, sum_by_cluster, "entry long, units long"
    )
    fixed_point_sum = F.sum(F.col("units").cast("decimal(20,0)"))
    total = (fixed_point_sum.cast("double") * _FITTING_UNIT).alias("sum")
    sums = (
        partial_sums.groupBy("restart", "entry").agg(total).toArrow().sort_by("entry")
    )

    def build_stats(restart: int, centres: np.ndarray) -> _ClusterStats:
        restart_sums = np.asarray(sums["sum"])[np.asarray(sums["restart"]) == restart]
        weights, costs, profile_sums = np.hsplit(
            restart_sums.reshape(len(centres), -1), [1, 2]
        )
        means = np.divide(profile_sums, weights, out=centres.copy(), where=weights > 0)
        return _ClusterStats(weights[:, 0], means, costs.sum())

    return {
        restart: build_stats(restart, centres) for restart, centres in models.items()
    }


def _choose_seeds(
    candidates: np.ndarray, weights: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007) on a few weighted candidates."""
    rng = np.random.default_rng(seed)
    sq_distances = np.square(candidates[:, None] - candidates).sum(2)
    chosen = []
    min_sq_distances = np.inf
    sampling_weights = weights
    while len(chosen) < count and sampling_weights.any():
        trials = rng.choice(
            len(sampling_weights), size=3, p=sampling_weights / sampling_weights.sum()
        )
        chosen.append(
            trials[
                (np.minimum(min_sq_distances, sq_distances[trials]) @ weights).argmin()
            ]
        )
        min_sq_distances = np.minimum(min_sq_distances, sq_distances[chosen[-1]])
        sampling_weights = weights * min_sq_distances
    return candidates[chosen]


def _fit_best_centres(
    points: DataFrame, num_clusters: int, num_restarts: int, tolerance: float
) -> np.ndarray:
    models = dict.fromkeys(range(num_restarts), np.zeros(0))
    for seed in range(_SEEDING_PASSES):
        models = _sample_candidates(
            points, models, _OVERSAMPLING_FACTOR * num_clusters, seed
        )
    candidate_stats = _compute_cluster_stats(points, models)
    models = {
        n: _choose_seeds(models[n], candidate_stats[n].weights, num_clusters, n)
        for n in models
    }

    costs = dict.fromkeys(models, np.inf)
    unconverged = dict(models)
    while unconverged:
        for restart, stats in _compute_cluster_stats(points, unconverged).items():
            models[restart] = unconverged[restart] = stats.means
            if stats.cost >= (1 - tolerance) * costs[restart]:
                del unconverged[restart]
            costs[restart] = stats.cost
    return np.unique(models[min(costs, key=costs.get)], axis=0)


def _assign_clusters(profiles: DataFrame, centres: np.ndarray) -> DataFrame:
    @F.arrow_udf("int")
    def find_nearest_centre(profile: pa.Array) -> pa.Array:
        # Unlike a matrix product, this gives equal profiles the same result anywhere in a batch.
        points = as_matrix(profile)
        sq_distances = [((points - centre) ** 2).sum(axis=1) for centre in centres]
        return pa.array(np.argmin(sq_distances, axis=0), pa.int32())

    return profiles.withColumn("cluster", find_nearest_centre("profile"))


def _compute_exact_means(assigned: DataFrame, centres: np.ndarray) -> np.ndarray:
    fixed_point = (F.col("col") / _FINAL_UNIT).cast("long").cast("decimal(18,0)")
    grouped = assigned.select("cluster", F.posexplode("profile")).groupBy(
        "cluster", "pos"
    )
    means = centres.copy()
    # Collects only one row per cluster and profile gene.
    for cluster, gene, cluster_size, total in grouped.agg(
        F.count("*"), F.sum(fixed_point)
    ).collect():
        means[cluster, gene] = int(total) / cluster_size * _FINAL_UNIT
    return means


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 8,
    num_restarts: int = 10,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Return each sample's ``cluster`` and its ``distance`` to the cluster mean.

    Each restart iterates until the relative decrease in its cost is within ``tolerance``.
    """
    if profiles.isEmpty():
        return profiles.selectExpr(*SAMPLE_KEY, "0 AS cluster", "0D AS distance")
    points = checkpoint(profiles.groupBy("profile").count())
    centres = _fit_best_centres(points, num_clusters, num_restarts, tolerance)
    assigned = _assign_clusters(profiles, centres)
    cluster_mean = F.get(
        F.lit(_compute_exact_means(assigned, centres).tolist()), "cluster"
    )
    return assigned.select(
        *SAMPLE_KEY,
        "cluster",
        F.sqrt(squared_distance("profile", cluster_mean)).alias("distance"),
    )
