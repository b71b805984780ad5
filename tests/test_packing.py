"""Test that row packing gives the same results regardless of row order and chunk size."""

import random
from collections import Counter

import pytest

from exprlake import packing
from tests.builders import sorted_rows, table


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_packs_merge_across_chunks_and_partitions(spark, monkeypatch, chunk):
    monkeypatch.setattr(packing, "CHUNK_ROWS", chunk)
    rng = random.Random(chunk)
    rows = [
        (rng.choice("aaabcé"), rng.randrange(9), rng.randrange(99)) for _ in range(200)
    ]
    input_df = table(spark, "key string, item long, value long", rows).repartition(3)

    def unpack(packed_df, column: str) -> list[tuple]:
        assert packed_df.where("item = sort_array(item)").count() == 4
        return sorted_rows(
            packed_df.selectExpr("key", f"inline(arrays_zip(item, {column}))")
        )

    max_values = {(key, item): value for key, item, value in sorted(rows)}
    merged_df = packing.merge_packs(
        packing.pack(input_df, ["key"]), ["key"], "item", value="descending"
    )
    assert unpack(merged_df, "value") == [
        (*key, value) for key, value in max_values.items()
    ]
    expected_counts = sorted(
        (*key, count) for key, count in Counter(row[:2] for row in rows).items()
    )
    assert (
        unpack(packing.count_items(input_df, ["key"], "item"), "copies")
        == expected_counts
    )
