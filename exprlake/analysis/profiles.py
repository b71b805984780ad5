"""Expression profiles for cross-run sample comparison, PCA and nearest-centroid classification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import as_matrix
from exprlake.functions.numbers import array_sum, coalesce_zero
from exprlake.operators.sample_labels import sample_cell_types
from exprlake.operators.vectors import log_cpm, sample_vectors
from exprlake.session import checkpoint
from exprlake.skew import (
    LookupTable,
    TileInput,
    compare_in_tiles,
    salted_join,
    union_by_name,
)
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY

PROFILE_GENES = 40
_TILE_ROWS = 2048


def build_sample_profiles(
    facts: DataFrame, num_genes: int = PROFILE_GENES
) -> DataFrame:
    """Build each sample's ``profile``: log CPM over the ``num_genes`` most widely measured genes.

    Missing counts are treated as zero. Samples with no reads in these genes are dropped.
    """
    vectors = checkpoint(sample_vectors(facts).select(*SAMPLE_KEY, "genes", "reads"))
    coverage_df = (
        vectors.select(F.explode("genes").alias("gene_id")).groupBy("gene_id").count()
    )
    gene_ids = sorted(
        row.gene_id
        for row in coverage_df.orderBy(F.desc("count"), "gene_id").take(num_genes)
    )

    def get_read_count(gene_id: Column) -> Column:
        return coalesce_zero(
            F.get("reads", (F.array_position("genes", gene_id) - 1).cast("int"))
        )

    reads = F.transform(F.lit(gene_ids).cast("array<long>"), get_read_count)
    samples = vectors.withColumn("reads", reads).withColumn("total", array_sum("reads"))
    profile = F.transform("reads", lambda count: log_cpm(count, F.col("total")))
    profiles = checkpoint(
        samples.select(*SAMPLE_KEY, "total", profile.alias("profile"))
    )
    return profiles.where("total > 0").drop("total")


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Return the squared Euclidean distance between two profiles."""
    return array_sum(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)))


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared distance from every point to every centroid, subject to rounding error."""
    return (
        (points**2).sum(axis=1)[:, None]
        + (centroids**2).sum(axis=1)
        - 2 * points @ centroids.T
    )


def sum_profiles(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the profile count ``n`` and the element-wise ``sums`` for each group."""
    elements = df.select(*group_cols, F.posexplode("profile")).groupBy(
        *group_cols, "pos"
    )
    elements = elements.agg(F.sum("col").alias("sum"), F.count("*").alias("n"))
    ordered_sums = F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"]
    return elements.groupBy(*group_cols).agg(
        ordered_sums.alias("sums"), F.max("n").alias("n")
    )


def _compute_mean_and_scatter(
    profiles: DataFrame, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and scatter matrix of the profiles.

    The data is shifted by ``origin``, one of the profiles, so that identical profiles give exactly
    zero scatter.
    """
    dim = len(origin) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            augmented = np.column_stack(
                [np.ones(len(batch)), as_matrix(batch["profile"]) - origin]
            )
            moments += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(moments.size), "value": moments.ravel()}
        )

    partial_moments_df = profiles.select("profile").mapInArrow(
        accumulate_moments, "entry long, value double"
    )
    # Safe to collect: one row per entry of a small square matrix, regardless of the sample count.
    entries = sorted(partial_moments_df.groupBy("entry").sum("value").collect())
    moments = np.array([value for _, value in entries]).reshape(dim, dim)
    count, total = moments[0, 0], moments[0, 1:]
    return origin + total / count, moments[1:, 1:] - np.outer(total, total) / count


def compute_principal_components(
    profiles: DataFrame, num_components: int = 2
) -> DataFrame:
    """Compute PCA scores ``pc1``, ``pc2``, ... per sample and their explained variance ratios.

    Each component's sign is chosen so that its largest-magnitude loading is positive. All scores
    and ratios are null if the total variance is zero.
    """
    pc_names = [f"pc{i}" for i in range(1, num_components + 1)]
    columns = dict.fromkeys(
        [*pc_names, *(f"{name}_share" for name in pc_names)], F.lit(None)
    )
    first_row = profiles.first()
    if first_row is not None:
        mean, scatter = _compute_mean_and_scatter(profiles, np.array(first_row.profile))
        if scatter.trace() > 0:
            columns = dict.fromkeys(columns, F.lit(0))
            eigenvalues, eigenvectors = np.linalg.eigh(scatter)
            for name, eigenvalue, loadings in zip(
                pc_names, eigenvalues[::-1], eigenvectors.T[::-1]
            ):
                loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
                products = F.zip_with(
                    "profile", F.lit(loadings.tolist()), lambda x, weight: x * weight
                )
                columns[name] = array_sum(products) - float(mean @ loadings)
                columns[f"{name}_share"] = F.lit(
                    float(max(eigenvalue, 0) / scatter.trace())
                )
    return profiles.select(
        *SAMPLE_KEY,
        *(value.cast("double").alias(name) for name, value in columns.items()),
    )


def _compute_held_out_centroids(
    labelled_df: DataFrame, global_sums: LookupTable
) -> LookupTable:
    """Compute each (dataset, label) pair's centroid from the other datasets only.

    The centroid is null if no other dataset has the label.
    """
    dataset_sums_df = sum_profiles(labelled_df, "dataset", "label").toDF(
        "dataset", "label", "own_sums", "own_n"
    )
    other_count = F.col("n") - F.col("own_n")
    centroid = F.when(
        other_count > 0,
        F.zip_with("sums", "own_sums", lambda a, b: (a - b) / other_count),
    )
    joined_df = global_sums.join(dataset_sums_df, spread=["dataset"])
    return LookupTable(
        joined_df.select("dataset", "label", centroid.alias("centroid")), ["dataset"]
    )


def _find_nearest_global_centroids(samples: pa.Table, labels: pa.Table) -> pa.Table:
    """Return the ``own_labels + 1`` nearest labels for each sample.

    The extra candidate ensures that the nearest label absent from the sample's dataset is included.
    """
    labels = labels.sort_by("label")
    centroids = as_matrix(labels["sums"]) / np.asarray(labels["n"])[:, None]
    distances = pairwise_squared_distances(as_matrix(samples["profile"]), centroids)
    sample_idx, rank = np.nonzero(
        np.arange(len(labels)) <= np.asarray(samples["own_labels"])[:, None]
    )
    label_idx = distances.argsort(axis=1, kind="stable")[sample_idx, rank]
    candidates = samples.select([*SAMPLE_KEY, "dataset"]).take(sample_idx)
    candidates = candidates.append_column("label", labels["label"].take(label_idx))
    return candidates.append_column("gap", pa.array(distances[sample_idx, label_idx]))


def predict_cell_types(
    profiles: DataFrame, samples: DataFrame, runs: DataFrame
) -> DataFrame:
    """Predict each sample's cell type with a leave-one-dataset-out nearest-centroid classifier.

    Labels absent from the sample's dataset use the global centroid. The dataset's contribution is
    subtracted only for the few labels that it contains.
    """
    enriched_df = salted_join(
        profiles, runs.select("run_id", "dataset"), RUN_KEY, ["sample_id"]
    )
    enriched_df = checkpoint(
        enriched_df.join(sample_cell_types(samples), list(SAMPLE_KEY), "left")
    )
    labelled_df = enriched_df.where(F.isnotnull("cell_type")).withColumnRenamed(
        "cell_type", "label"
    )
    global_sums = LookupTable(sum_profiles(labelled_df, "label"), ["label"])
    held_out_centroids = _compute_held_out_centroids(labelled_df, global_sums)
    held_out_df = held_out_centroids.join(enriched_df, spread=SAMPLE_KEY).where(
        F.isnotnull("centroid")
    )
    held_out_df = held_out_df.withColumn("gap", squared_distance("profile", "centroid"))

    with_counts_df = LookupTable(
        held_out_centroids.table.groupBy("dataset").count(), ["dataset"]
    ).join(enriched_df, "left", SAMPLE_KEY)
    with_counts_df = with_counts_df.withColumn("own_labels", coalesce_zero("count"))
    tile_inputs = (
        TileInput(df.withColumn("all", F.lit(0)), key_cols, F.lit(1 / _TILE_ROWS))
        for df, key_cols in (
            (with_counts_df, SAMPLE_KEY),
            (global_sums.table, ["label"]),
        )
    )
    schema = "run_id string, sample_id string, dataset string, label string, gap double"
    nearest_df = compare_in_tiles(
        "all", *tile_inputs, _find_nearest_global_centroids, schema
    )
    other_labels_df = LookupTable.of_keys(
        held_out_centroids.table, ["dataset", "label"]
    ).join(nearest_df, "left_anti", SAMPLE_KEY)

    candidate = F.struct("gap", "label").alias("option")
    nearest_label = F.min("option")["label"]
    candidate_dfs = (
        df.select(*SAMPLE_KEY, candidate) for df in (held_out_df, other_labels_df)
    )
    return (
        union_by_name(enriched_df.select(*SAMPLE_KEY, "cell_type"), *candidate_dfs)
        .groupBy(*SAMPLE_KEY)
        .agg(
            F.max("cell_type").alias("cell_type"),
            nearest_label.alias("predicted_cell_type"),
        )
    )
