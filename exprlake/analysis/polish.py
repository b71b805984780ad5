"""Tukey's median polish of each run's log counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import to_dense_matrix, flatten_lists
from exprlake.functions.numbers import sorted_median
from exprlake.operators.vectors import (
    cells,
    run_shapes,
    sample_vectors,
    with_gene_values,
)
from exprlake.session import checkpoint
from exprlake.skew import LookupTable, exact_median
from exprlake.sources.tables import GENE_KEY, RUN_KEY, SAMPLE_KEY

MAX_CELLS_PER_TASK = 2_000_000


def _row_medians(matrix: np.ndarray) -> np.ndarray:
    """Return row medians, ignoring NaN.

    Faster than ``nanmedian``: NaN sorts last, so the middle values can be indexed directly.
    """
    sorted_matrix = np.sort(matrix, axis=1)
    valid_counts = np.isfinite(matrix).sum(axis=1)
    row_idx = np.arange(len(matrix))
    return (
        sorted_matrix[row_idx, (valid_counts - 1) // 2]
        + sorted_matrix[row_idx, valid_counts // 2]
    ) / 2


def _polish_single_task(vectors: DataFrame, num_iterations: int) -> DataFrame:
    """Apply median polish to each run in a single task. The caller must check that the runs fit."""

    def polish_run(run_table: pa.Table) -> pa.Table:
        residuals = np.log2(
            1
            + to_dense_matrix(
                run_table, "reads", np.unique(flatten_lists(run_table["genes"]))
            )
        )
        sample_effects = np.zeros(len(run_table))
        for _ in range(num_iterations):
            residuals -= _row_medians(residuals.T)
            sample_medians = _row_medians(residuals)
            residuals -= sample_medians[:, None]
            sample_effects += sample_medians
        fit_columns = {
            "sample_effect": sample_effects,
            "residual_spread": _row_medians(np.abs(residuals)),
        }
        return pa.table(
            {**{name: run_table[name] for name in SAMPLE_KEY}, **fit_columns}
        )

    schema = (
        "run_id string, sample_id string, sample_effect double, residual_spread double"
    )
    return vectors.groupBy("run_id").applyInArrow(polish_run, schema)


def _compute_gene_effects(vectors: DataFrame, gene_fits_in_task: bool) -> DataFrame:
    residuals_df = cells(vectors).selectExpr(
        *GENE_KEY, "log2(1D + reads) - sample_effect AS rest"
    )
    if not gene_fits_in_task:
        return exact_median(residuals_df, GENE_KEY, "rest", "gene_effect")
    per_gene_df = residuals_df.groupBy(*GENE_KEY).agg(
        F.sort_array(F.collect_list("rest")).alias("rest")
    )
    return per_gene_df.select(*GENE_KEY, sorted_median("rest").alias("gene_effect"))


def _polish_distributed(
    vectors: DataFrame, num_iterations: int, gene_fits_in_task: bool
) -> DataFrame:
    """Apply median polish to runs of any size, checkpointing only gene effects between iterations.

    Cell residuals need not be stored: a gene's cumulative effect equals the median of its log
    counts minus the sample effects, and vice versa.
    """
    residuals_sql = (
        "sort_array(zip_with(reads, gene_effect, (r, effect) -> log2(1D + r) - effect))"
    )
    fitted_df = vectors.withColumn("sample_effect", F.lit(0.0))
    for _ in range(num_iterations):
        fitted_df = (
            with_gene_values(
                vectors, checkpoint(_compute_gene_effects(fitted_df, gene_fits_in_task))
            )
            .withColumn("rest", F.expr(residuals_sql))
            .withColumn("sample_effect", sorted_median("rest"))
        )
    abs_residuals = F.expr(
        "sort_array(transform(rest, value -> abs(value - sample_effect)))"
    )
    return fitted_df.withColumn("sizes", abs_residuals).select(
        *SAMPLE_KEY, "sample_effect", sorted_median("sizes").alias("residual_spread")
    )


def median_polish(
    facts: DataFrame, num_iterations: int = 5, cells_per_task: int = MAX_CELLS_PER_TASK
) -> DataFrame:
    """Estimate each sample's robust effect on log counts and its median absolute residual.

    Each iteration subtracts gene medians, then sample medians. No task processes more than
    ``cells_per_task`` cells: larger runs are partitioned alternately by gene and by sample, and a
    distributed median is used if a single gene exceeds the limit.
    """
    vectors = checkpoint(sample_vectors(facts))
    exceeds_task_limit = F.col("gene_count") > cells_per_task / F.col("sample_count")
    large_runs = LookupTable(run_shapes(vectors).where(exceeds_task_limit), RUN_KEY)
    polished_df = _polish_single_task(
        large_runs.join(vectors, "left_anti", ["sample_id"]), num_iterations
    )
    if large_runs.is_empty:
        return polished_df
    gene_fits_in_task = large_runs.table.where(
        F.col("sample_count") > cells_per_task
    ).isEmpty()
    large_run_vectors = checkpoint(large_runs.pick(vectors, "sample_id"))
    return polished_df.unionByName(
        _polish_distributed(large_run_vectors, num_iterations, gene_fits_in_task)
    )
