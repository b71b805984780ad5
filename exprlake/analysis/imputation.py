"""Imputation of missing counts from the observed values in each run's count matrix."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.operators.vectors import (
    repartition_by_block,
    cells,
    run_genes,
    sample_vectors,
    with_gene_values,
    with_run_values,
)
from exprlake.session import checkpoint
from exprlake.skew import adaptive_skew_join, union_by_name, with_row_number
from exprlake.sources.tables import CELL_KEY, GENE_KEY, RUN_KEY, SAMPLE_KEY

# Strength of the prior that shrinks each sample's slope towards 1. When the sum of squared
# deviations of the gene means equals this value, the slope is halfway between 1 and its OLS fit.
_SLOPE_PRIOR = 20.0


def _find_missing_cells(vectors: DataFrame) -> DataFrame:
    measured_genes = (
        run_genes(vectors)
        .groupBy("run_id")
        .agg(F.collect_list("gene_id").alias("measured"))
    )
    missing_gene_id = F.explode(F.array_except("measured", "genes")).alias("gene_id")
    return with_run_values(vectors, measured_genes).select(*SAMPLE_KEY, missing_gene_id)


def _log_reads() -> Column:
    return F.log2(1.0 + F.col("reads"))


def _estimate_cells(
    vectors: DataFrame, is_training: Column, target_cells: DataFrame
) -> DataFrame:
    """Add an ``estimate`` to ``target_cells``, fitted only on cells matching ``is_training``.

    Each sample is linearly regressed on its run's gene means. ``level`` captures sequencing depth,
    and ``slope`` accounts for shallow libraries, whose low counts are compressed towards zero.
    """
    gene_mean = F.avg(F.when(is_training, _log_reads())).alias("gene_mean")
    gene_means = checkpoint(cells(vectors).groupBy(*GENE_KEY).agg(gene_mean))

    n = F.count("*")
    slope_numerator = n * F.covar_pop("gene_mean", _log_reads()) + _SLOPE_PRIOR
    training_cells = cells(with_gene_values(vectors, gene_means), "gene_mean").where(
        is_training
    )
    sample_fits = training_cells.groupBy(*SAMPLE_KEY).agg(
        F.avg(_log_reads()).alias("level"),
        F.avg("gene_mean").alias("centre"),
        (slope_numerator / (n * F.var_pop("gene_mean") + _SLOPE_PRIOR)).alias("slope"),
    )
    estimate_expr = (
        "greatest(coalesce(level + slope * (gene_mean - centre), gene_mean, level), 0)"
    )
    joined = adaptive_skew_join(
        adaptive_skew_join(target_cells, gene_means, GENE_KEY, "left"),
        sample_fits,
        SAMPLE_KEY,
        "left",
    )
    return joined.selectExpr(*target_cells.columns, f"{estimate_expr} AS estimate")


def impute_counts(facts: DataFrame, holdout_interval: int = 10) -> DataFrame:
    """Estimate log2(1 + count) for missing (``absent``) and held-out (``hidden``) cells.

    Held-out cells are used to measure the imputation error. A cell is held out if its gene id plus
    its sample's row number within the run is a multiple of ``holdout_interval``, which distributes
    the holdout set evenly across genes and samples.
    """
    vectors = checkpoint(sample_vectors(facts))
    sample_positions = with_row_number(
        vectors.select(*SAMPLE_KEY), RUN_KEY, ["sample_id"]
    )
    vectors = checkpoint(
        repartition_by_block(vectors.join(sample_positions, list(SAMPLE_KEY), "left"))
    )
    is_holdout = (
        F.pmod("gene_id", holdout_interval) + F.col("position")
    ) % holdout_interval == 0
    target_cells = union_by_name(
        cells(vectors)
        .where(is_holdout)
        .select(*CELL_KEY, F.lit("hidden").alias("kind"), _log_reads().alias("actual")),
        _find_missing_cells(vectors).withColumn("kind", F.lit("absent")),
    )
    return _estimate_cells(vectors, ~is_holdout, target_cells)
