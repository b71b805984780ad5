"""Deduplicate labels to one per sample, from tables with zero or more rows per sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import any_null, parse_flowcell
from exprlake.sources.tables import SAMPLE_KEY

UNKNOWN_LABELS = ("", "nan")


def is_known(label_col: str) -> Column:
    """Return a predicate that matches labels other than null, the empty string and ``nan``."""
    return ~F.col(label_col).isin(*UNKNOWN_LABELS)


def sample_groups(samples: DataFrame) -> DataFrame:
    """Return the minimum non-null ``group_name`` per sample."""
    valid_samples = samples.where(~any_null(["sample_id", "group_name"]))
    return valid_samples.groupBy(*SAMPLE_KEY).agg(
        F.min("group_name").alias("group_name")
    )


def sample_conditions(samples: DataFrame) -> DataFrame:
    """Return the minimum (``cell_type``, ``status``) pair per sample, skipping pairs with nulls."""
    labelled_samples = samples.where(~any_null(["sample_id", "cell_type", "status"]))
    pairs = labelled_samples.groupBy(*SAMPLE_KEY).agg(
        F.min(F.struct("cell_type", "status")).alias("pair")
    )
    return pairs.select(*SAMPLE_KEY, "pair.*")


def sample_cell_types(samples: DataFrame) -> DataFrame:
    """Return the minimum known ``cell_type`` per sample."""
    labelled_samples = samples.where(is_known("cell_type"))
    return labelled_samples.groupBy(*SAMPLE_KEY).agg(
        F.min("cell_type").alias("cell_type")
    )


def sample_libraries(facts: DataFrame) -> DataFrame:
    """Return the minimum ``library_name`` per sample."""
    # A string minimum uses sort-based aggregation. With min instead of min_by, Spark would
    # optimise away the distinct as redundant and sort the entire fact table.
    libraries = facts.select(*SAMPLE_KEY, "library_name").distinct()
    min_library_name = F.min_by("library_name", "library_name").alias("library_name")
    return libraries.groupBy(*SAMPLE_KEY).agg(min_library_name)


def sample_flowcells(facts: DataFrame) -> DataFrame:
    """Return each sample's ``flowcell``, or null if it cannot be parsed from the library name."""
    return sample_libraries(facts).select(
        *SAMPLE_KEY, parse_flowcell("library_name").alias("flowcell")
    )
