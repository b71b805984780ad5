"""Find co-expressed gene pairs across all runs, and group them into modules.

Correlation sums are computed as matrix products. Genes are split into blocks and samples into
shards; each task multiplies two blocks over one shard, and only strongly correlated pairs are
materialised as rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlake.functions.arrays import as_lists, as_matrix, flatten_lists, owners
from exprlake.operators.components import connected_components
from exprlake.operators.vectors import (
    cells,
    log_cpm,
    partitioned_labelled_vectors,
    with_gene_values,
)
from exprlake.session import checkpoint, default_task_count
from exprlake.skew import adaptive_skew_join, with_row_number
from exprlake.sources.tables import GENE_KEY, SAMPLE_KEY

_MIN_SUM_OF_SQUARES = 1e-9


def _build_centred_vectors(
    facts: DataFrame, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return a zero-based ``slot`` per high-coverage gene, and each sample's ``cells`` for them.

    Each cell holds the gene's ``slot`` and ``z``, its log CPM minus the gene's mean in the run.
    """
    vectors = checkpoint(partitioned_labelled_vectors(facts))
    means = (
        cells(vectors)
        .groupBy(*GENE_KEY)
        .agg(F.avg("log_cpm").alias("mean"), F.count("*").alias("n"))
    )
    means = checkpoint(means)
    coverage = means.groupBy("gene_id").agg(F.sum("n").alias("n"))
    eligible_genes = coverage.where(100 * F.col("n") >= min_percent * vectors.count())
    slots = with_row_number(eligible_genes, [], ["gene_id"]).selectExpr(
        "gene_id", "int(position - 1) AS slot"
    )
    slots = checkpoint(slots)

    def centre_cell(cell: Column) -> Column:
        z = log_cpm(cell["reads"], F.col("total")) - cell["mean"]
        return F.struct(cell["slot"].alias("slot"), z.alias("z"))

    eligible_cells = F.expr(
        "filter(arrays_zip(slot, reads, mean), cell -> cell.slot IS NOT NULL)"
    )
    with_slots = with_gene_values(
        vectors, adaptive_skew_join(means.drop("n"), slots, ["gene_id"], "left")
    )
    return slots, with_slots.select(
        *SAMPLE_KEY, F.transform(eligible_cells, centre_cell).alias("cells")
    )


def _build_tiles(vectors: DataFrame, num_blocks: int, block_size: int) -> DataFrame:
    """Emit each sample's cells per block pair (``low``, ``high``); ``right`` is null if equal."""
    blocks_expr = f"transform(sequence(0, {num_blocks - 1}), b -> filter(cells, c -> c.slot div {block_size} = b))"
    num_tasks = default_task_count(vectors.sparkSession)
    shard = F.pmod(
        F.xxhash64(*SAMPLE_KEY),
        math.ceil(2 * num_tasks / (num_blocks * (num_blocks + 1))),
    )
    # posexplode_outer stops Spark from inferring a filter that would evaluate ``parts`` twice.
    return (
        vectors.select(shard.alias("shard"), F.expr(blocks_expr).alias("parts"))
        .selectExpr("shard", "parts", "posexplode_outer(parts) AS (low, left)")
        .selectExpr(
            "shard", "low", "left", f"posexplode(slice(parts, low + 1, {num_blocks}))"
        )
        .selectExpr(
            "shard",
            "low",
            "low + pos AS high",
            "left",
            "if(pos > 0, col, NULL) AS right",
        )
    )


def _to_dense_block(
    block_cells: pa.Array, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block as a dense matrix with 0 for missing cells, and a mask of the present ones."""
    values, mask = np.zeros((2, len(block_cells), block_size))
    indices = owners(block_cells), flatten_lists(block_cells, "slot") % block_size
    values[indices], mask[indices] = flatten_lists(block_cells, "z"), 1
    return values, mask


def _compute_partial_sums(tiles: DataFrame, block_size: int) -> DataFrame:
    """Sum shared samples, cross products and both sides' squares per shard, gene and block."""

    def multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((block_size, 4 * block_size))
        for batch in batches:
            low = batch["low"][0].as_py()
            high = batch["high"][0].as_py()
            x, mask_x = _to_dense_block(batch["left"], block_size)
            y, mask_y = (
                (x, mask_x)
                if low == high
                else _to_dense_block(batch["right"], block_size)
            )
            sums += np.hstack(
                [mask_x.T @ mask_y, x.T @ y, (x * x).T @ mask_y, mask_x.T @ (y * y)]
            )
        key_columns = {
            "a": low * block_size + np.arange(block_size),
            "high": np.full(block_size, high),
        }
        yield pa.record_batch({**key_columns, "sums": as_lists(sums)})

    shards = tiles.groupBy("low", "high", "shard")
    return shards.applyInArrow(multiply_blocks, "a long, high long, sums array<double>")


def _filter_correlated_pairs(
    partial_sums: DataFrame, block_size: int, min_correlation: float, min_samples: int
) -> DataFrame:
    """Merge the partial sums across shards, and keep the slot pairs that meet both thresholds."""

    def merge_and_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(4 * block_size)
        for batch in batches:
            a = batch["a"][0].as_py()
            high = batch["high"][0].as_py()
            sums += as_matrix(batch["sums"]).sum(axis=0)
        num_shared, products, squares_a, squares_b = sums.reshape(4, block_size)
        b = high * block_size + np.arange(block_size)
        has_variance = np.minimum(squares_a, squares_b) > _MIN_SUM_OF_SQUARES
        is_valid = (b > a) & (num_shared >= min_samples) & has_variance
        correlation = products / np.sqrt(np.where(is_valid, squares_a * squares_b, 1))
        pairs = {
            "a": np.full(block_size, a),
            "b": b,
            "shared_samples": num_shared.astype(np.int64),
        }
        pairs = pa.record_batch({**pairs, "correlation": correlation})
        yield pairs.filter(is_valid & (np.abs(correlation) >= min_correlation))

    schema = "a long, b long, shared_samples long, correlation double"
    return partial_sums.groupBy("a", "high").applyInArrow(merge_and_filter, schema)


def find_coexpressed_pairs(
    facts: DataFrame,
    min_correlation: float = 0.7,
    min_samples: int = 20,
    min_percent: int = 10,
    block_genes: int = 1024,
) -> DataFrame:
    """Find strongly correlated pairs among genes measured in at least ``min_percent`` of samples.

    Log CPM is centred within each run first, so study differences cause no spurious correlations.
    """
    slots, centred = _build_centred_vectors(facts, min_percent)
    num_genes = max(slots.count(), 1)
    block_size = min(num_genes, block_genes)

    tiles = _build_tiles(centred, math.ceil(num_genes / block_size), block_size)
    pairs = _filter_correlated_pairs(
        _compute_partial_sums(tiles, block_size),
        block_size,
        min_correlation,
        min_samples,
    )
    gene_pairs = pairs.join(slots.toDF("gene_a", "a"), "a").join(
        slots.toDF("gene_b", "b"), "b"
    )
    return gene_pairs.select("gene_a", "gene_b", "shared_samples", "correlation")


def find_gene_modules(pairs: DataFrame) -> DataFrame:
    """Group genes into modules by connected component, and flag each highest-degree gene as hub."""
    edges = checkpoint(pairs.select("gene_a", "gene_b"))
    endpoints = edges.select(F.explode(F.array("gene_a", "gene_b")).alias("gene_id"))
    degrees = endpoints.groupBy("gene_id").agg(F.count("*").alias("degree"))
    genes = degrees.join(
        connected_components(edges).toDF("gene_id", "component"), "gene_id"
    )
    module_window = Window.partitionBy("component")
    return genes.select(
        "gene_id",
        F.min("gene_id").over(module_window).alias("module_id"),
        F.count("*").over(module_window).alias("module_size"),
        "degree",
        (
            F.row_number().over(module_window.orderBy(F.desc("degree"), "gene_id")) == 1
        ).alias("is_hub"),
    )
