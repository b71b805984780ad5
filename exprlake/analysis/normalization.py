"""Normalization methods that make counts comparable between samples."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import flatten_lists, owners
from exprlake.functions.numbers import array_sum, sorted_median
from exprlake.operators.vectors import (
    PER_MILLION,
    cells,
    library_size,
    sample_vectors,
    partitioned_labelled_vectors,
    with_gene_values,
    with_run_values,
)
from exprlake.session import checkpoint, write_through
from exprlake.skew import first_per_group, salted_join
from exprlake.sources.tables import CELL_KEY, GENE_KEY, RUN_KEY, SAMPLE_KEY


def normalize(facts: DataFrame, genes: DataFrame) -> DataFrame:
    """Compute CPM, log CPM, RPKM and TPM for each cell. RPKM and TPM require the gene length."""
    gene_lengths = genes.where("gene_id IS NOT NULL AND gene_length > 0").groupBy(
        *GENE_KEY
    )
    vectors = checkpoint(sample_vectors(facts))
    vectors = with_gene_values(
        vectors, gene_lengths.agg(F.max("gene_length").alias("bases"))
    )
    reads_per_base = F.expr(
        "zip_with(reads, bases, (reads, bases) -> coalesce(reads / bases, 0))"
    )
    cpm = F.try_divide(PER_MILLION * F.col("reads"), "total")
    return cells(
        vectors.withColumn("total_rate", array_sum(reads_per_base)), "bases"
    ).select(
        *CELL_KEY,
        cpm.alias("cpm"),
        "log_cpm",
        (1000 * cpm / F.col("bases")).alias("rpkm"),
        F.try_divide(PER_MILLION * F.col("reads") / F.col("bases"), "total_rate").alias(
            "tpm"
        ),
    )


def _with_run_size(gene_stats: DataFrame, vectors: DataFrame) -> DataFrame:
    run_sizes = vectors.groupBy("run_id").agg(F.count("*").alias("run_samples"))
    return salted_join(gene_stats, run_sizes, RUN_KEY, ["gene_id"])


def with_size_factors(vectors: DataFrame) -> DataFrame:
    """Add each sample's median-of-ratios size factor (Anders and Huber, 2010).

    Ratios are relative to each gene's geometric mean within the run. Only genes with reads in
    every sample are used, and ``size_factor`` is null if there are none.
    """
    gene_stats = (
        cells(vectors)
        .groupBy(*GENE_KEY)
        .agg(
            F.count_if(F.col("reads") > 0).alias("detected"),
            F.avg(F.log("reads")).alias("mean_log"),
        )
    )
    log_geomeans = _with_run_size(gene_stats, vectors).selectExpr(
        *GENE_KEY, "if(detected = run_samples, mean_log, NULL) AS typical"
    )
    log_ratios = (
        "sort_array(array_compact(zip_with(reads, typical, (r, t) -> ln(r) - t)))"
    )
    return (
        with_gene_values(vectors, log_geomeans)
        .withColumn("log_ratios", F.expr(log_ratios))
        .select(
            *vectors.columns,
            F.size("log_ratios").cast("long").alias("genes_used"),
            F.exp(sorted_median("log_ratios")).alias("size_factor"),
        )
    )


def median_ratio_size_factors(facts: DataFrame) -> DataFrame:
    """Return the size factor and the number of genes used for each sample that has reads."""
    sized_vectors = with_size_factors(checkpoint(partitioned_labelled_vectors(facts)))
    return sized_vectors.select(*SAMPLE_KEY, "genes_used", "size_factor")


def _trim_mask(values: np.ndarray, percent: int) -> np.ndarray:
    """Return a mask excluding the lowest and highest ``percent``; ties are broken by position."""
    num_trimmed = len(values) * percent // 100
    mask = np.zeros(len(values), bool)
    mask[values.argsort(kind="stable")[num_trimmed : len(values) - num_trimmed]] = True
    return mask


def _compute_tmm_log_factor(
    obs: np.ndarray,
    ref: np.ndarray,
    obs_total: float,
    ref_total: float,
    ratio_trim: int,
    level_trim: int,
) -> float:
    """Return the trimmed, precision-weighted mean log ratio of positive counts ``obs`` to ``ref``."""
    if len(obs) < 2:
        return 0.0
    # Above this limit, doubles cannot distinguish all ratios and products, so use exact arithmetic.
    if int(obs.max()) * int(ref.max()) < 2**52:
        ratios, levels = obs / ref, obs * ref
    else:
        ratios = np.array(list(map(Fraction, obs.tolist(), ref.tolist())))
        levels = obs.astype(object) * ref.astype(object)
    keep_mask = _trim_mask(ratios, ratio_trim) & _trim_mask(levels, level_trim)
    obs, ref = obs[keep_mask], ref[keep_mask]
    precision = 1 / (
        np.maximum(obs_total - obs, 1) / (obs_total * obs)
        + (ref_total - ref) / (ref_total * ref)
    )
    return float(precision @ np.log2((obs / obs_total) / (ref / ref_total))) / float(
        precision.sum()
    )


def _with_log_factor(
    paired_vectors: DataFrame, ratio_trim: int, level_trim: int
) -> DataFrame:
    """Add ``log_factor`` by applying :func:`_compute_tmm_log_factor` to each vector and its reference."""

    def compute_log_factors(*columns: pa.Array) -> pa.Array:
        log_factors = []
        for total, ref_total, *list_values in zip(*columns):
            genes, reads, ref_genes, ref_reads = (
                values.values.to_numpy() for values in list_values
            )
            ref_idx = np.searchsorted(ref_genes[:-1], genes)
            detected_in_both = (
                (ref_genes[ref_idx] == genes) & (reads > 0) & (ref_reads[ref_idx] > 0)
            )
            counts = (
                reads[detected_in_both],
                ref_reads[ref_idx[detected_in_both]],
                total.as_py(),
                ref_total.as_py(),
            )
            log_factors.append(_compute_tmm_log_factor(*counts, ratio_trim, level_trim))
        return pa.array(log_factors, pa.float64())

    columns = "total", "base_total", "genes", "reads", "base_genes", "base"
    return paired_vectors.withColumn(
        "log_factor", F.arrow_udf(compute_log_factors, "double")(*columns)
    )


def trimmed_mean_factors(
    facts: DataFrame, ratio_trim: int = 30, level_trim: int = 5
) -> DataFrame:
    """Compute TMM normalization factors (Robinson and Oshlack, 2010).

    The reference is each run's most deeply sequenced sample. ``ratio_trim`` and ``level_trim`` are
    the percentages of genes trimmed from each tail, by ratio and by expression level respectively.
    """
    vectors = sample_vectors(facts).where("has_reads")
    vectors = write_through(vectors.withColumn("library_size", library_size()))
    deepest_samples = first_per_group(
        vectors, RUN_KEY, [F.desc("total"), F.desc("library_size"), "sample_id"]
    )
    reference = deepest_samples.selectExpr(
        *RUN_KEY, "genes AS base_genes", "reads AS base", "total AS base_total"
    )
    factors = _with_log_factor(
        with_run_values(vectors, reference), ratio_trim, level_trim
    )
    factors = checkpoint(factors.select(*SAMPLE_KEY, "library_size", "log_factor"))
    run_means = factors.groupBy("run_id").agg(F.avg("log_factor").alias("centre"))
    return salted_join(factors, run_means, RUN_KEY, ["sample_id"]).selectExpr(
        *SAMPLE_KEY,
        "library_size",
        "pow(2, log_factor) AS raw_factor",
        "pow(2, log_factor - centre) AS norm_factor",
    )


def _assign_quantile_targets(reads: pa.Array, targets: pa.Array) -> pa.Array:
    """Map each count to the target for its rank within the sample, averaging targets over ties."""
    sample_idx = owners(reads)
    counts = flatten_lists(reads)
    order = np.lexsort((counts, sample_idx))
    is_group_start = (np.diff(counts[order], prepend=-1) != 0) | (
        np.diff(sample_idx, prepend=-1) != 0
    )
    tie_group = np.cumsum(is_group_start) - 1
    values = np.empty(len(counts))
    values[order] = (
        np.bincount(tie_group, flatten_lists(targets)) / np.bincount(tie_group)
    )[tie_group]
    return pa.ListArray.from_arrays(
        np.searchsorted(sample_idx, np.arange(len(reads) + 1)), values
    )


def quantile_normalize(facts: DataFrame) -> DataFrame:
    """Quantile-normalize counts within each run, using only genes present in all of its samples."""
    vectors = checkpoint(partitioned_labelled_vectors(facts))
    gene_stats = _with_run_size(cells(vectors).groupBy(*GENE_KEY).count(), vectors)
    complete_vectors = (
        with_gene_values(
            vectors, gene_stats.selectExpr(*GENE_KEY, "count = run_samples AS complete")
        )
        .withColumn(
            "used",
            F.expr("filter(arrays_zip(genes, reads, complete), c -> c.complete)"),
        )
        .select(*SAMPLE_KEY, "block", "total", "used.genes", "used.reads")
    )
    complete_vectors = checkpoint(complete_vectors).where(F.size("genes") > 0)
    targets = (
        complete_vectors.select("run_id", F.posexplode(F.sort_array("reads")))
        .groupBy("run_id", "pos")
        .agg(F.avg("col").alias("target"))
        .groupBy("run_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "target")))["target"].alias(
                "targets"
            )
        )
    )
    normalized_values = F.arrow_udf(_assign_quantile_targets, "array<double>")(
        "reads", "targets"
    )
    normalized_vectors = with_run_values(complete_vectors, targets).withColumn(
        "normalized_value", normalized_values
    )
    return cells(normalized_vectors, "normalized_value").select(
        *CELL_KEY, "normalized_value"
    )
