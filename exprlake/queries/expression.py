"""Queries for expression normalisation, QC, summary statistics and differential testing."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.analysis import (
    coexpression,
    correlation,
    differential,
    gene_summaries,
    label_check,
    normalization,
    polish,
    sample_qc,
)
from exprlake.queries.inputs import read_facts, read_genes, read_runs, read_samples


def duplicate_libraries(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples with identical counts, which must not be treated as replicates."""
    return sample_qc.find_duplicate_libraries(read_facts(spark, folder))


def library_qc_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-sample depth, detected genes and read concentration to spot failed libraries."""
    return sample_qc.compute_library_metrics(read_facts(spark, folder))


def sample_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Flag samples that are closer to another biological group than to their own."""
    return label_check.check_labels(
        read_facts(spark, folder), read_samples(spark, folder)
    )


def sample_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's three most correlated samples within its run."""
    return correlation.best_correlated(read_facts(spark, folder))


def flowcell_confounding(spark: SparkSession, folder: str) -> DataFrame:
    """Measure confounding between flowcells and biological groups in each run."""
    return sample_qc.flowcell_confounding(
        read_facts(spark, folder), read_samples(spark, folder)
    )


def top_expressed_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten genes by read count for each sample."""
    return sample_qc.find_top_expressed_genes(read_facts(spark, folder))


def normalize_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise counts to CPM, log CPM, RPKM and TPM."""
    return normalization.normalize(read_facts(spark, folder), read_genes(spark, folder))


def median_ratio_size_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each sample's size factor within its run using the median-of-ratios method."""
    return normalization.median_ratio_size_factors(read_facts(spark, folder))


def trimmed_mean_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute TMM factors that correct library sizes for composition bias."""
    return normalization.trimmed_mean_factors(read_facts(spark, folder))


def quantile_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Quantile-normalise counts so that all samples in a run have the same distribution."""
    return normalization.quantile_normalize(read_facts(spark, folder))


def filter_expressed_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the genes in each run that are expressed in enough samples to be tested."""
    return gene_summaries.flag_expressed_genes(
        read_facts(spark, folder), read_samples(spark, folder)
    )


def group_expression_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each gene's expression by run and biological group."""
    return gene_summaries.summarise_groups(
        read_facts(spark, folder), read_samples(spark, folder)
    )


def most_variable_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 genes with the highest variance across samples in each run."""
    return gene_summaries.most_variable_genes(read_facts(spark, folder))


def cell_type_atlas(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate gene expression by cell type across all datasets and add a marker score."""
    runs = read_runs(spark, folder)
    samples = read_samples(spark, folder)
    return gene_summaries.cell_type_atlas(runs, samples, read_facts(spark, folder))


def differential_expression(spark: SparkSession, folder: str) -> DataFrame:
    """Run per-gene Welch tests of each biological state against its control, with q-values."""
    return differential.run_welch_tests(
        read_facts(spark, folder), read_samples(spark, folder)
    )


def dispersion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit dispersion between replicates as a function of mean gene count for each run."""
    return differential.dispersion_trend(
        read_facts(spark, folder), read_samples(spark, folder)
    )


def gene_coexpression(spark: SparkSession, folder: str) -> DataFrame:
    """Find co-expressed pairs among the genes measured in enough samples."""
    return coexpression.find_coexpressed_pairs(read_facts(spark, folder))


def coexpression_modules(spark: SparkSession, folder: str) -> DataFrame:
    """Group genes linked by an absolute correlation of at least 0.8 into modules and flag hubs."""
    pairs = coexpression.find_coexpressed_pairs(
        read_facts(spark, folder), min_correlation=0.8
    )
    return coexpression.find_gene_modules(pairs)


def median_polish(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each sample's effect and residual spread by median polish of log counts."""
    return polish.median_polish(read_facts(spark, folder))
