"""Test the data skew utilities and the query plans that depend on them."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from exprlake import skew
from exprlake.operators import vectors
from exprlake.operators.components import connected_components
from exprlake.queries import deliveries, raw, warehouse
from exprlake.session import checkpoint
from exprlake.sources.tsv import CountMatrices
from tests.builders import facts, lines, sorted_rows, table

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
MANY_TASKS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_TASKS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def _final_plan(capsys, df) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def _largest_partition_share(df) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_and_medians_for_groups_spanning_partitions(spark, configure):
    configure(MANY_TASKS)
    rng = random.Random(4)
    sizes = {"a": 1, "b": 2, "hot": 3000, "m": 7, "warm": 501}
    groups = {
        key: [rng.randrange(40) for _ in range(size)] for key, size in sizes.items()
    }
    df = table(
        spark, "key string, n long", [(k, n) for k, ns in groups.items() for n in ns]
    )

    expected = [
        (k, n, i + 1, len(ns))
        for k, ns in groups.items()
        for i, n in enumerate(sorted(ns))
    ]
    assert sorted(sorted_rows(skew.with_row_number(df, ["key"], ["n"]))) == expected
    medians = dict(sorted_rows(skew.exact_median(df, ["key"], "n", "median")))
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


def test_adaptive_skew_join_splits_hot_key_between_aggregations(
    spark, configure, capsys
):
    configure(NO_BROADCAST | MANY_TASKS | SMALL_TASKS)
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 500, 0) AS key", "id"
    )
    joined_df = skew.adaptive_skew_join(
        df, df.groupBy("key").agg(F.avg("id").alias("mean")), ["key"]
    )
    assert "skew=true" in _final_plan(
        capsys, joined_df.groupBy("key").agg(F.expr("max(id - mean)"))
    )


def test_salted_join_distributes_hot_key_without_aqe_skew_handling(spark, configure):
    configure(NO_BROADCAST | MANY_TASKS)
    df = spark.range(9000).selectExpr("'hot' AS key", "id")
    joined_df = skew.salted_join(
        df, table(spark, "key string", [("hot",)]), ["key"], ["id"]
    )
    assert joined_df.count() == 9000 and _largest_partition_share(joined_df) < 0.4


def test_oversized_salted_partitions_are_split_further(spark, configure):
    configure(
        NO_BROADCAST | MANY_TASKS | SMALL_TASKS | {"spark.sql.shuffle.partitions": "32"}
    )
    df = spark.range(200_000, numPartitions=8).selectExpr("'hot' AS key", "id")
    joined_df = skew.salted_join(
        df, table(spark, "key string", [("hot",)]), ["key"], ["id"]
    )
    assert _largest_partition_share(checkpoint(joined_df)) < 0.5 / skew.NUM_SALTS


def test_large_matrix_header_join_is_distributed_across_partitions(spark, configure):
    configure(NO_BROADCAST | MANY_TASKS)
    assert (
        _largest_partition_share(
            CountMatrices.of(lines(spark, {"hot": "1\t2\t3\n" * 20_000})).rows()
        )
        < 0.2
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(1 << 20, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_threshold(
    spark, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    matched_df = skew.LookupTable(spark.range(0, 100, 2), ["id"]).pick(spark.range(10))
    assert join in _final_plan(capsys, matched_df) and matched_df.count() == 5


def test_lookup_table_size_includes_map_contents(spark):
    large_map_df = spark.range(1).selectExpr(
        "id", "map('key', repeat('x', 5000)) AS settings"
    )
    assert skew.LookupTable(large_map_df, ["id"]).totals["size"] > 5000


def test_skewed_sample_is_deduplicated_before_building_vectors(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(vectors, "FACTS_PER_BLOCK", 100)
    skewed_rows = [("hot", n % 2, "a", n) for n in range(500)]
    other_rows = [
        ("cold", 2, "a", 1),
        ("cold", 1, "a", 7),
        ("cold", 1, "a", 3),
        ("cold", 3, "a", -1),
    ]
    vectors_df = vectors.sample_vectors(facts(spark, skewed_rows + other_rows)).select(
        "run_id", "genes", "reads"
    )
    assert sorted_rows(vectors_df) == [
        ("cold", [1, 2], [7, 1]),
        ("hot", [0, 1], [498, 499]),
    ]
    assert "functions=[partial_max(expression_value" in _final_plan(capsys, vectors_df)


@pytest.mark.parametrize("broadcast_bytes", [0, skew.BROADCAST_BYTES])
def test_connected_components_of_long_chain_and_star_graphs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    chain = [(n, n + 1) for n in range(400)]
    star = [(1000, 1001 + n) for n in range(300)]
    edges = table(
        spark,
        "a long, b long",
        chain + star + [(2000, 2001), (2001, 2000), (7, 7), (9, None)],
    )
    components = connected_components(edges).groupBy("component")
    sizes = components.agg(F.min("node"), F.count("*")).drop("component")
    assert sorted_rows(sizes) == [(0, 401), (1000, 301), (2000, 2)]


def test_facts_are_exploded_after_the_last_shuffle(
    spark, small_tables, configure, capsys
):
    configure(NO_BROADCAST)
    plan = _final_plan(capsys, raw.expression_table(spark, small_tables))
    assert plan.index("Generate posexplode") < plan.index("Exchange")


def test_quality_suite_plan_has_no_joins(spark, small_tables, capsys):
    assert "Join" not in _final_plan(
        capsys, warehouse.quality_suite(spark, small_tables)
    )


@pytest.mark.parametrize(
    ("query", "scanned"),
    [
        (warehouse.foreign_key_violations, "fact_expression"),
        (warehouse.quality_suite, "fact_expression"),
        (warehouse.warehouse_sql, "fact_expression"),
        (raw.validation_rule_results, "matrix_lines"),
        (raw.library_count_checks, "matrix_lines"),
    ],
)
def test_plan_scans_large_table_once(
    spark, small_tables, configure, capsys, query, scanned
):
    configure(NO_BROADCAST | {"spark.sql.maxMetadataStringLength": "1000"})
    plan = _final_plan(capsys, query(spark, small_tables))
    assert plan.count(f"/{scanned}.parquet") == 1 and "ShuffledHashJoin" not in plan


def test_unreadable_source_files_scans_source_table_directly(spark, small_tables):
    (source,) = deliveries.unreadable_source_files(spark, small_tables).inputFiles()
    assert source.endswith("source_files.parquet")
