"""Random-effects meta-analysis of independent studies (DerSimonian and Laird, 1986)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.analysis.differential import CONTROL_STATUS, compute_welch_contrasts
from exprlake.functions.significance import two_sided_p, with_q_value
from exprlake.operators.history import lineage_families
from exprlake.session import checkpoint
from exprlake.skew import LookupTable, first_per_group
from exprlake.sources.tables import RUN_KEY

_COMPARISON_KEYS = ("cell_type", "status")
_POOLING_KEYS = (*_COMPARISON_KEYS, "gene_id")


def _select_independent_runs(runs: DataFrame) -> LookupTable:
    """Select the latest of each set of runs that share files, so republished data counts once."""
    lineage_runs = lineage_families(runs).join(
        runs.select("run_id", "loaded_at"), "run_id"
    )
    latest = first_per_group(
        lineage_runs, ["root_run_id"], [F.desc("loaded_at"), "run_id"]
    )
    return LookupTable(latest.select("run_id"), RUN_KEY)


def pool_studies(studies: DataFrame) -> DataFrame:
    """Pool each gene's ``effect`` and ``variance`` across two or more studies of a comparison.

    Uses three aggregation passes so that no single task holds all the rows of a gene that every
    study measures.
    """
    effect = F.col("effect")
    weight = 1 / F.col("variance")
    fixed_effects = studies.groupBy(*_POOLING_KEYS).agg(
        F.count("*").alias("studies"),
        F.sum(weight).alias("all_weight"),
        (F.sum(weight * effect) / F.sum(weight)).alias("common"),
    )
    with_fixed_effects = LookupTable(
        fixed_effects.where("studies >= 2"), _POOLING_KEYS
    ).join(studies, spread=RUN_KEY)
    excess_heterogeneity = F.sum(weight * (effect - F.col("common")) ** 2) - (
        F.count("*") - 1
    )
    scale = F.sum(weight * (F.col("all_weight") - weight) / F.col("all_weight"))
    tau_squared = F.greatest(
        F.try_divide(excess_heterogeneity, scale), F.lit(0.0)
    ).alias("tau_squared")
    tau_lookup = LookupTable(
        with_fixed_effects.groupBy(*_POOLING_KEYS, "studies").agg(tau_squared),
        _POOLING_KEYS,
    )

    weight = 1 / (F.col("variance") + F.col("tau_squared"))
    pooled = tau_lookup.join(studies, spread=RUN_KEY).groupBy(
        *_POOLING_KEYS, "studies", "tau_squared"
    )
    pooled = pooled.agg(
        (F.sum(weight * effect) / F.sum(weight)).alias("pooled_log2_fold_change"),
        (1 / F.sqrt(F.sum(weight))).alias("standard_error"),
    )
    p_value = two_sided_p(
        F.expr("pooled_log2_fold_change / standard_error"), F.lit(math.inf)
    )
    return with_q_value(pooled.withColumn("p_value", p_value), _COMPARISON_KEYS)


def run_meta_analysis(
    runs: DataFrame, samples: DataFrame, facts: DataFrame, control: str = CONTROL_STATUS
) -> DataFrame:
    """Estimate the pooled effect of each status per gene and cell type across independent runs."""
    independent_runs = _select_independent_runs(runs)
    filtered_inputs = (
        independent_runs.pick(df, "sample_id") for df in (facts, samples)
    )
    contrasts = compute_welch_contrasts(*filtered_inputs, control).where(
        F.isnotnull("variance")
    )
    studies = contrasts.selectExpr(
        "run_id", *_POOLING_KEYS, "log2_fold_change AS effect", "variance"
    )
    return pool_studies(checkpoint(studies))
