"""Tests for the Arrow batch size limit that bounds how much text a task holds in memory."""

import pyarrow as pa

from exprlake.llm.words import with_small_arrow_batches


def test_limits_arrow_batch_size(spark):
    df = spark.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) || id AS text"
    )
    batch_sizes = with_small_arrow_batches(df).mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert max(row.size for row in batch_sizes.collect()) < 5 << 20
