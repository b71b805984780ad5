"""Mergeable quantile sketches with logarithmic buckets (Masson, Rim and Lee, VLDB 2019).

A sketch is the set of ``bucket, weight`` rows for one key, so it can be stored as a plain table
and merged by summing weights. Unlike sampling-based sketches, it is independent of row order.
Values spanning eighteen orders of magnitude need about two thousand buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(1 << 20)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from the non-null values, which must be finite and non-negative."""
    bucket = F.when(
        F.col(value_col) > 0, F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR))
    )
    non_null_df = df.where(F.isnotnull(value_col))
    grouped = non_null_df.groupBy(*keys, bucket.otherwise(_ZERO_BUCKET).alias("bucket"))
    return grouped.agg(F.count("*").alias("weight"))


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same ``keys``, with no loss of accuracy."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the ``count`` of values per key, plus one column for each named quantile."""
    key_window = Window.partitionBy(*keys)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (1 + _BUCKET_GROWTH_FACTOR)
    )
    ranked_df = sketches.select(
        *keys,
        F.when(F.col("bucket") > _ZERO_BUCKET, bucket_value)
        .otherwise(0.0)
        .alias("value"),
        F.sum("weight").over(key_window.orderBy("bucket")).alias("rank"),
        F.sum("weight").over(key_window).alias("count"),
    )
    quantiles = (
        F.min(
            F.when(F.col("rank") >= probability * F.col("count"), F.col("value"))
        ).alias(name)
        for name, probability in probabilities.items()
    )
    return ranked_df.groupBy(*keys).agg(F.max("count").alias("count"), *quantiles)
