"""Label lookups and deterministic, size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.skew import LookupTable


def hash_uniform(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, row_count: int, limit: int, keys: Sequence[str]
) -> DataFrame:
    """Sample at most ``limit`` of ``row_count`` rows, in an order determined only by ``keys``.

    Rows are pre-filtered within each partition, so only about ``limit`` of them are sorted.
    """
    sample_key = hash_uniform(*keys)
    fraction = (1.1 * limit + 100) / max(row_count, 1)
    return df.where(sample_key < fraction).orderBy(sample_key, *keys).limit(limit)


def build_label_lookup(labels: DataFrame, label_col: str) -> LookupTable:
    """Map each ``doc_id`` to the mean of its non-null labels, i.e. the fraction of positives."""
    typed_df = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("label")
    )
    return LookupTable(
        typed_df.dropna().groupBy("doc_id").agg(F.avg("label").alias("label")),
        ["doc_id"],
    )
