"""Per-run negative binomial GLM of each gene's counts on cell type and status.

1. Compute size factors and group samples into strata with the same labels and similar depth.
   This keeps the data per gene small regardless of the number of samples in the run.
2. Estimate each gene's dispersion by the method of moments and shrink it towards the run's trend.
3. Fit the log-linear model by iteratively reweighted least squares (IRLS), vectorized over genes.
4. Shrink fold changes using a normal prior estimated per comparison, and adjust the Wald tests
   for multiple testing.

The steps follow Robinson and Smyth (2007) and Love, Huber and Anders (2014).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlake.analysis.differential import CONTROL_STATUS
from exprlake.analysis.normalization import with_size_factors
from exprlake.functions.arrays import to_dense_matrix
from exprlake.functions.significance import two_sided_p, with_q_value
from exprlake.operators.sample_labels import is_known, sample_conditions
from exprlake.operators.vectors import (
    cells,
    partitioned_labelled_vectors,
    filter_valid_facts,
    apply_per_run,
)
from exprlake.session import write_through
from exprlake.skew import LookupTable, cogroup, salted_join, union_by_name
from exprlake.sources.tables import GENE_KEY, RUN_KEY

FACTORS = ("cell_type", "status")
SUMS_PER_TASK = 500_000

_DEPTH_STEPS_PER_DOUBLING = 4
_TYPICAL_DISPERSION = 0.1
_MIN_DISPERSION = 1e-4
_PRIOR_COUNT = 0.125
_RIDGE_PENALTY = 1e-6
_MAX_FIT_ITERATIONS = 50

# Given the ridge penalty above, only unidentifiable coefficients reach this standard error.
_UNIDENTIFIABLE_STD_ERROR = 100

_SUM_EXPRESSIONS = {
    "n": "count(*)",
    "reads": "sum(double(reads))",
    "size": "sum(size)",
    "size_squares": "sum(size * size)",
    "read_squares": "sum(reads / size * reads)",
}
_FIT_SCHEMA = (
    "run_id string, factor string, level string, baseline string, gene_id long, base_mean double, "
    "dispersion double, freedom double, log2_fold_change double, standard_error double, "
    "converged boolean, reason string"
)


def _build_sized_vectors(facts: DataFrame, samples: DataFrame) -> DataFrame:
    """Build labelled vectors with a median-of-ratios ``size``, falling back to relative depth."""
    labels = sample_conditions(
        samples.where(is_known("cell_type") & is_known("status"))
    )
    vectors = write_through(partitioned_labelled_vectors(facts, labels))
    geomean_totals = vectors.groupBy("run_id").agg(
        F.exp(F.avg(F.log("total"))).alias("typical_total")
    )
    sized_vectors = (
        salted_join(with_size_factors(vectors), geomean_totals, RUN_KEY, ["sample_id"])
        .withColumn(
            "size", F.coalesce("size_factor", F.col("total") / F.col("typical_total"))
        )
        .withColumn("depth", F.floor(F.log2("size") * _DEPTH_STEPS_PER_DOUBLING))
    )
    return write_through(sized_vectors.select(*vectors.columns, "size", "depth"))


def _compute_gene_moments(vectors: DataFrame) -> DataFrame:
    """Compute each gene's mean and ``raw`` dispersion from the within-group Pearson statistic.

    Low-count replicate groups carry little information about dispersion, so their degrees of
    freedom (``freedom``) are down-weighted.
    """
    groups = cells(vectors).groupBy(*GENE_KEY, *FACTORS)
    groups = groups.agg(
        *(F.expr(expr).alias(name) for name, expr in _SUM_EXPRESSIONS.items())
    )
    n, reads, size, size_squares, read_squares = map(F.col, _SUM_EXPRESSIONS)
    rate = reads / size
    overdispersion = _TYPICAL_DISPERSION * reads / n
    raw_dispersion = (read_squares / rate - reads - (n - 1)) / (
        rate * (size - size_squares / size)
    )
    dof = (n - 1) * (overdispersion / (1 + overdispersion)) ** 2
    return groups.groupBy(*GENE_KEY).agg(
        (F.sum(reads) / F.sum(size)).alias("base_mean"),
        F.sum(dof).alias("freedom"),
        F.try_divide(F.sum(F.when(dof > 0, dof * raw_dispersion)), F.sum(dof)).alias(
            "raw"
        ),
    )


def _shrink_dispersions(genes: DataFrame, prior_dof: float) -> DataFrame:
    """Shrink each gene's dispersion towards its run's weighted trend ``level + slope / mean``."""
    weight = F.col("freedom")
    x = F.expr("try_divide(1, base_mean)")
    y = F.col("raw")

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(F.sum(weight * value), F.sum(weight))

    x_variance = weighted_mean(x * x) - weighted_mean(x) ** 2
    raw_slope = F.when(
        x_variance > 1e-6 * weighted_mean(x * x),
        (weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)) / x_variance,
    )
    slope = F.greatest(raw_slope, F.lit(0))
    trends = genes.groupBy("run_id").agg(
        slope.alias("slope"),
        (weighted_mean(y) - slope * weighted_mean(x)).alias("level"),
    )
    trend = F.greatest("level", F.lit(_MIN_DISPERSION)) + F.col("slope") * x
    weighted_sum = weight * F.greatest(y, F.lit(0)) + prior_dof * trend
    return salted_join(genes, trends, RUN_KEY, ["gene_id"]).select(
        *GENE_KEY,
        F.when(F.isnotnull("level"), weighted_sum / (weight + prior_dof)).alias(
            "dispersion"
        ),
        (weight + prior_dof).alias("freedom"),
    )


def _fit_irls(
    design: np.ndarray, reads: np.ndarray, size: np.ndarray, dispersion: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model by IRLS and return coefficients, standard errors and convergence flags.

    ``reads``, ``size`` and ``dispersion`` have shape (genes, strata). ``dispersion`` is that of
    each stratum's summed counts.
    """
    reads = reads + _PRIOR_COUNT * size
    is_observed = size > 0
    log_rate = np.log(np.where(is_observed, reads, 1) / np.where(is_observed, size, 1))
    ridge = _RIDGE_PENALTY * np.eye(design.shape[1])
    for _ in range(_MAX_FIT_ITERATIONS):
        expected = size * np.exp(log_rate)
        damping = 1 / (1 + dispersion * expected)
        information = (design.T * (expected * damping)[:, None, :]) @ design + ridge
        response = (expected * log_rate + reads - expected) * damping
        coefficients = np.linalg.solve(information, (response @ design)[..., None])[
            ..., 0
        ]
        step = np.where(is_observed, coefficients @ design.T - log_rate, 0)
        max_step = np.abs(step).max(axis=1, keepdims=True)
        log_rate += step / np.maximum(max_step, 1)
        converged = max_step[:, 0] < 1e-6
        if converged.all():
            break
    std_errors = np.sqrt(np.linalg.inv(information).diagonal(axis1=1, axis2=2))
    return coefficients, std_errors, converged


def _build_design_matrix(strata: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return the design matrix and a table describing its indicator columns.

    The matrix has an intercept and one indicator per non-baseline level.
    """
    terms, columns = [], [np.ones(len(strata))]
    for factor in FACTORS:
        labels = np.asarray(strata[factor])
        baseline = strata[f"base_{factor}"][0].as_py()
        for level in sorted(set(labels) - {baseline}):
            terms.append({"factor": factor, "level": level, "baseline": baseline})
            columns.append(labels == level)
    terms_schema = pa.schema(
        dict.fromkeys(("factor", "level", "baseline"), pa.string())
    )
    return np.column_stack(columns), pa.Table.from_pylist(terms, terms_schema)


def _fit_block(strata: pa.Table, genes: pa.Table) -> pa.Table:
    """Fit all genes in a block. They belong to the same run, so they share a design matrix."""
    genes = genes.sort_by("gene_id")
    n, reads, size = (
        np.nan_to_num(to_dense_matrix(strata, name, np.asarray(genes["gene_id"]))).T
        for name in ("n", "reads", "size")
    )
    design, terms = _build_design_matrix(strata)
    # Emit a row per non-baseline level where the gene was measured, or one null-level row if none.
    output_mask = n @ design > 0
    output_mask[:, 0] = ~output_mask[:, 1:].any(axis=1)
    is_fitted = np.asarray(genes["dispersion"].is_valid()) & ~output_mask[:, 0]

    stratum_dispersion = np.asarray(genes["dispersion"])[:, None] / np.maximum(n, 1)
    (coefficients, std_errors), converged = np.zeros((2, *output_mask.shape)), np.zeros(
        len(genes), bool
    )
    coefficients[is_fitted], std_errors[is_fitted], converged[is_fitted] = _fit_irls(
        design, reads[is_fitted], size[is_fitted], stratum_dispersion[is_fitted]
    )

    gene_idx, term_idx = np.nonzero(output_mask)
    reason_masks = {
        "no_comparison": term_idx == 0,
        "no_reads": reads.sum(axis=1)[gene_idx] == 0,
        "no_replicates": ~is_fitted[gene_idx],
        "confounded": std_errors[output_mask] >= _UNIDENTIFIABLE_STD_ERROR,
    }
    reason = np.select(list(reason_masks.values()), list(reason_masks), "")
    terms = terms.take(pa.array(term_idx - 1, mask=term_idx == 0))
    return pa.table(
        {
            **{
                name: genes[name].take(gene_idx)
                for name in (*GENE_KEY, "dispersion", "freedom")
            },
            **dict(zip(terms.column_names, terms.columns)),
            "base_mean": (reads.sum(axis=1) / size.sum(axis=1))[gene_idx],
            "log2_fold_change": pa.array(
                coefficients[output_mask] / math.log(2), mask=reason != ""
            ),
            "standard_error": pa.array(
                std_errors[output_mask] / math.log(2), mask=reason != ""
            ),
            "converged": pa.array(converged[gene_idx], mask=~is_fitted[gene_idx]),
            "reason": pa.array(reason, pa.string(), mask=reason == ""),
        }
    )


def _aggregate_by_stratum(vectors: DataFrame) -> DataFrame:
    """Collect per-gene sums into arrays, with one row per stratum and gene ``block``."""
    stratum_keys = [
        "run_id",
        "block",
        *FACTORS,
        "depth",
        *(f"base_{factor}" for factor in FACTORS),
    ]
    return (
        cells(vectors)
        .withColumn("block", F.pmod(F.xxhash64("gene_id"), "blocks"))
        .groupBy(*stratum_keys, "gene_id")
        .agg(
            *(
                F.expr(_SUM_EXPRESSIONS[name]).alias(name)
                for name in ("n", "reads", "size")
            )
        )
        .groupBy(*stratum_keys)
        .agg(F.collect_list(F.struct("gene_id", "n", "reads", "size")).alias("sums"))
        .selectExpr(
            *stratum_keys, "sums.gene_id AS genes", "sums.n", "sums.reads", "sums.size"
        )
    )


def _fit_blocks(vectors: DataFrame, genes: DataFrame, control: str) -> DataFrame:
    """Aggregate counts by gene and stratum, then fit each run's genes in blocks of bounded size."""
    designs = vectors.groupBy("run_id").agg(
        F.count_distinct(*FACTORS, "depth").alias("strata"),
        sum(map(F.count_distinct, FACTORS)).alias("levels"),
        F.min("cell_type").alias("base_cell_type"),
        F.min(F.struct(F.col("status") != control, "status"))["status"].alias(
            "base_status"
        ),
    )
    designs = designs.join(genes.groupBy("run_id").count(), "run_id")
    num_blocks = F.ceil(F.expr("strata * levels * count") / SUMS_PER_TASK)
    designs = LookupTable(
        designs.withColumn("blocks", num_blocks).drop("strata", "levels", "count"),
        RUN_KEY,
    )

    genes_with_block = designs.join(genes, spread=["gene_id"]).select(
        *genes.columns, F.pmod(F.xxhash64("gene_id"), "blocks").alias("block")
    )
    strata = apply_per_run(
        designs.join(vectors, spread=["block"]), _aggregate_by_stratum
    )
    return cogroup(strata, genes_with_block, ["run_id", "block"]).applyInArrow(
        _fit_block, _FIT_SCHEMA
    )


def fit_count_models(
    facts: DataFrame,
    samples: DataFrame,
    control: str = CONTROL_STATUS,
    prior_dof: float = 10.0,
) -> DataFrame:
    """Test each ``level`` of each ``factor`` against its ``baseline``, per run and gene.

    The baseline is the ``control`` status, falling back to the run's first label in sort order.
    ``prior_dof`` is the prior degrees of freedom: the weight, in replicates, given to the run's
    trend when estimating a gene's dispersion.

    Every measured gene in every run appears in the output. Untestable rows have null statistics
    and a ``reason``: no_labelled_samples, no_comparison, no_reads, no_replicates or confounded.
    ``converged`` indicates whether the gene's fit converged.
    """
    vectors = _build_sized_vectors(facts, samples)
    moments = write_through(apply_per_run(vectors, _compute_gene_moments))
    genes = write_through(_shrink_dispersions(moments, prior_dof))
    fits = _fit_blocks(vectors, genes, control)

    comparison_keys = ["run_id", "factor", "level"]
    lfc = F.col("log2_fold_change")
    std_error = F.col("standard_error")
    # Match the normal prior to the 95th percentile of the absolute log fold changes.
    prior_variance = (
        F.percentile(F.abs(lfc), 0.95).over(Window.partitionBy(*comparison_keys)) / 1.96
    ) ** 2
    tests = fits.withColumns(
        {
            "shrunken_log2_fold_change": lfc
            * prior_variance
            / (prior_variance + std_error**2),
            "p_value": two_sided_p(lfc / std_error, F.col("freedom")),
        }
    )
    unlabelled = (
        filter_valid_facts(facts)
        .select(*GENE_KEY)
        .distinct()
        .join(genes, list(GENE_KEY), "left_anti")
    )
    unlabelled = unlabelled.withColumn("reason", F.lit("no_labelled_samples"))
    return union_by_name(
        with_q_value(tests.drop("freedom"), comparison_keys), unlabelled
    )
