"""Differential expression between biological states, and dispersion between replicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlake.functions.significance import two_sided_p, with_q_value
from exprlake.operators.sample_labels import sample_conditions, sample_groups
from exprlake.operators.vectors import (
    cells,
    labelled_vectors,
    partitioned_labelled_vectors,
    apply_per_run,
)
from exprlake.session import checkpoint
from exprlake.skew import salted_join
from exprlake.sources.tables import GENE_KEY, RUN_KEY

CONTROL_STATUS = "control"

_COMPARISON_KEYS = ("run_id", "cell_type", "status")
_MIN_SQUARED_ERROR = 1e-12
_MIN_SPREAD = 1e-18


def _compute_contrasts(vectors: DataFrame, control: str) -> DataFrame:
    group_stats = (
        cells(vectors)
        .groupBy(*GENE_KEY, "cell_type", "status")
        .agg(
            F.count("*").alias("n"),
            F.avg("log_cpm").alias("mean"),
            (F.var_samp("log_cpm") / F.count("*")).alias("error"),
        )
    )
    control_stats = F.when(F.col("status") == control, F.struct("n", "mean", "error"))
    baseline = F.first(control_stats, ignorenulls=True).over(
        Window.partitionBy(*GENE_KEY, "cell_type")
    )
    pairs = group_stats.where("n >= 2").withColumn("base", baseline)

    squared_error = F.col("error") + F.col("base.error")
    variance = F.when(squared_error >= _MIN_SQUARED_ERROR, squared_error)
    dof_denominator = F.expr(
        "pow(error, 2) / (n - 1) + pow(base.error, 2) / (base.n - 1)"
    )
    return pairs.where((F.col("status") != control) & F.isnotnull("base")).select(
        *_COMPARISON_KEYS,
        "gene_id",
        F.col("n").alias("n_status"),
        F.col("base.n").alias("n_control"),
        (F.col("mean") - F.col("base.mean")).alias("log2_fold_change"),
        variance.alias("variance"),
        F.try_divide(variance**2, dof_denominator).alias("freedom"),
    )


def compute_welch_contrasts(
    facts: DataFrame, samples: DataFrame, control: str = CONTROL_STATUS
) -> DataFrame:
    """Compute the mean log CPM difference between each status and control, per run and cell type.

    ``variance`` and ``freedom`` (degrees of freedom) are null when the variance between replicates
    is near zero.
    """
    labelled = labelled_vectors(facts, sample_conditions(samples))
    return apply_per_run(labelled, lambda vectors: _compute_contrasts(vectors, control))


def run_welch_tests(
    facts: DataFrame, samples: DataFrame, control: str = CONTROL_STATUS
) -> DataFrame:
    """Run Welch's t-test on each contrast from :func:`compute_welch_contrasts`.

    P-values are adjusted for multiple testing within each comparison.
    """
    p_value = two_sided_p(
        F.col("log2_fold_change") / F.sqrt("variance"), F.col("freedom")
    )
    tests = compute_welch_contrasts(facts, samples, control).withColumn(
        "p_value", p_value
    )
    return with_q_value(tests.drop("variance", "freedom"), _COMPARISON_KEYS)


def dispersion_trend(
    facts: DataFrame, samples: DataFrame, min_reads: int = 10
) -> DataFrame:
    """Fit ``dispersion = intercept + slope / mean`` by least squares for each run.

    Each (gene, group) pair with replicates and at least ``min_reads`` reads is one data point.
    Counts are scaled to the run's mean depth. The scaling is applied to the moments of the read
    fractions rather than to every cell.
    """
    vectors = checkpoint(partitioned_labelled_vectors(facts, sample_groups(samples)))
    depths = vectors.groupBy("run_id").agg(F.avg("total").alias("depth"))
    read_fraction = F.col("reads") / F.col("total")
    moments = (
        cells(vectors)
        .groupBy(*GENE_KEY, "group_name")
        .agg(
            F.sum(F.col("reads").cast("double")).alias("reads"),
            F.avg(read_fraction).alias("mean_share"),
            F.var_samp(read_fraction).alias("share_variance"),
        )
    )
    replicated = moments.where(
        F.isnotnull("share_variance") & (F.col("reads") >= max(min_reads, 1))
    )

    inverse_mean = 1 / (F.col("depth") * F.col("mean_share"))
    dispersion = F.col("share_variance") / F.col("mean_share") ** 2 - inverse_mean
    x_variance = F.var_pop(inverse_mean)
    slope = F.when(
        x_variance >= _MIN_SPREAD, F.covar_pop(dispersion, inverse_mean) / x_variance
    )
    fits = (
        salted_join(replicated, depths, RUN_KEY, ["gene_id"])
        .groupBy("run_id")
        .agg(
            F.count("*").alias("points"),
            (F.avg(dispersion) - slope * F.avg(inverse_mean)).alias("intercept"),
            slope.alias("slope"),
        )
    )
    return fits.where("points >= 3")
