"""Queries that fit models to expression data."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.analysis import (
    batch_effects,
    clustering,
    count_model,
    imputation,
    meta_analysis,
    neighbours,
    profiles,
)
from exprlake.queries.inputs import read_facts, read_runs, read_samples


def _read_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.build_sample_profiles(read_facts(spark, folder))


def similar_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Find each sample's five nearest neighbours in other runs."""
    return neighbours.find_similar_samples(_read_profiles(spark, folder))


def sample_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Project sample profiles onto their first two principal components."""
    return profiles.compute_principal_components(_read_profiles(spark, folder))


def cluster_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Group samples into at most eight clusters by expression profile."""
    return clustering.cluster_profiles(_read_profiles(spark, folder))


def predict_cell_type(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each sample's cell type from the other datasets and return it with the given label."""
    samples = read_samples(spark, folder)
    runs = read_runs(spark, folder)
    return profiles.predict_cell_types(_read_profiles(spark, folder), samples, runs)


def impute_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing counts, plus a 10% holdout of known counts to measure the error."""
    return imputation.impute_counts(read_facts(spark, folder))


def count_model_differential(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate, shrink and test negative-binomial fold changes by cell type and status."""
    facts = read_facts(spark, folder)
    samples = read_samples(spark, folder)
    return count_model.fit_count_models(facts, samples)


def remove_batch_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all datasets into one log CPM table with run and flowcell effects removed."""
    runs = read_runs(spark, folder)
    samples = read_samples(spark, folder)
    return batch_effects.remove_batch_effects(runs, samples, read_facts(spark, folder))


def expression_meta_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Pool the effect of each status on each gene across all independent studies."""
    runs = read_runs(spark, folder)
    samples = read_samples(spark, folder)
    return meta_analysis.run_meta_analysis(runs, samples, read_facts(spark, folder))
