"""Detection of swapped or incorrect labels by comparing samples with their run's group centroids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import to_dense_matrix, to_dense_log_cpm, flatten_lists
from exprlake.operators.sample_labels import sample_groups
from exprlake.operators.vectors import TIE_DECIMALS, cells, partitioned_labelled_vectors
from exprlake.session import checkpoint
from exprlake.skew import TileInput, compare_in_tiles
from exprlake.sources.tables import GENE_KEY, SAMPLE_KEY

_DISTANCE_SCHEMA = (
    "run_id string, sample_id string, group_name string, own_distance double, "
    "nearest_group string, nearest_distance double, score double"
)


def _compute_group_distances(samples: pa.Table, groups: pa.Table) -> pa.Table:
    """Compute each sample's distance to its own group and to the nearest group in ``groups``.

    Undefined distances are returned as infinity.
    """
    groups = groups.sort_by("group_name")
    gene_ids = np.union1d(
        flatten_lists(samples["genes"]), flatten_lists(groups["genes"])
    )
    log_cpm = to_dense_log_cpm(samples, gene_ids)
    sums = to_dense_matrix(groups, "sums", gene_ids)
    member_counts = to_dense_matrix(groups, "members", gene_ids)
    is_own_group = np.asarray(samples["group_name"])[:, None] == np.asarray(
        groups["group_name"]
    )

    distances = np.full(is_own_group.shape, np.inf)
    for group_idx in range(len(groups)):
        is_member = is_own_group[:, [group_idx]]
        num_others = member_counts[group_idx] - is_member
        residuals = log_cpm - (sums[group_idx] - is_member * log_cpm) / np.where(
            num_others > 0, num_others, np.nan
        )
        num_genes = np.isfinite(residuals).sum(axis=1)
        np.divide(
            np.nansum(residuals**2, axis=1),
            num_genes,
            out=distances[:, group_idx],
            where=num_genes > 0,
        )
    distances = np.sqrt(distances)

    scores = distances.round(TIE_DECIMALS)
    nearest_idx = np.arange(len(samples)), scores.argmin(axis=1)
    return pa.table(
        {
            **{name: samples[name] for name in (*SAMPLE_KEY, "group_name")},
            "own_distance": distances.min(axis=1, where=is_own_group, initial=np.inf),
            "nearest_group": groups["group_name"].take(nearest_idx[1]),
            "nearest_distance": distances[nearest_idx],
            "score": scores[nearest_idx],
        }
    )


def check_labels(
    facts: DataFrame, samples: DataFrame, tile_cells: int = 500_000
) -> DataFrame:
    """Flag samples as ``suspect`` if they are closer to another group than to their own.

    Distance is the root mean square difference between the sample's log CPM and the group mean.
    A leave-one-out mean is used for the sample's own group.
    """
    vectors = checkpoint(partitioned_labelled_vectors(facts, sample_groups(samples)))
    groups = (
        cells(vectors)
        .groupBy(*GENE_KEY, "group_name")
        .agg(F.sum("log_cpm").alias("sums"), F.count("*").alias("members"))
        .groupBy("run_id", "group_name")
        .agg(F.collect_list(F.struct("gene_id", "sums", "members")).alias("all"))
        .selectExpr(
            "run_id", "group_name", "all.gene_id AS genes", "all.sums", "all.members"
        )
    )
    tile_fraction = F.greatest(F.size("genes") / tile_cells, F.lit(1 / 2048))
    distances = compare_in_tiles(
        "run_id",
        TileInput(vectors, ["sample_id"], tile_fraction),
        TileInput(checkpoint(groups), ["group_name"], tile_fraction),
        _compute_group_distances,
        _DISTANCE_SCHEMA,
    )

    def is_finite(col_name: str) -> Column:
        return F.col(col_name) < float("inf")

    nearest = F.struct("score", "nearest_group", "nearest_distance")
    min_distances = distances.groupBy(*SAMPLE_KEY, "group_name").agg(
        F.min(F.when(is_finite("own_distance"), F.col("own_distance"))).alias(
            "own_distance"
        ),
        F.min(F.when(is_finite("score"), nearest)).alias("nearest"),
    )
    return min_distances.selectExpr(
        "* EXCEPT (nearest)",
        "nearest.nearest_group",
        "nearest.nearest_distance",
        "own_distance IS NOT NULL AND nearest.nearest_group != group_name AS suspect",
    )
