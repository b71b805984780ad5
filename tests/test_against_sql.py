"""Compare every query that has a SQL equivalent with DuckDB on real, corrupted and empty tables."""

import math
from collections import defaultdict
from decimal import Decimal
from statistics import mean, pvariance, variance

import pyarrow.parquet as pq
import pytest

from exprlake import skew
from exprlake.cli import QUERIES
from exprlake.operators import vectors
from exprlake.queries import (
    audit_sql,
    expression_sql,
    raw_sql,
    streams_sql,
    warehouse_sql,
)
from exprlake.sources.tables import SCHEMAS
from tests.builders import arrow_table, rows_by_key
from tests.comparison import assert_matches_sql, assert_same_table, connect
from tests.random_tables import random_tables

STATEMENTS = {
    name.lower(): sql
    for module in (raw_sql, warehouse_sql, audit_sql, expression_sql, streams_sql)
    for name, sql in vars(module).items()
    if name.lower() in QUERIES
} | {"warehouse_sql": warehouse_sql.LONG_GENE_EXPRESSION}

# Synthetic corruption: nulls, duplicates, conflicts, and a skewed key with a third of all fact rows.
CORRUPTION_SQL = {
    "dim_run": "SELECT * REPLACE ('study' || hash(run_id) % 2 AS dataset) FROM dim_run",
    "dim_gene": """
        FROM dim_gene UNION ALL
        SELECT run_id, if(gene_id % 3 = 0, NULL, gene_id), [NULL, 0, 77][1 + gene_id % 7 % 3]
        FROM dim_gene WHERE run_id < '8' AND gene_id % 11 = 0""",
    "dim_sample": """
        FROM dim_sample UNION ALL
        SELECT * REPLACE (NULL AS status, 'a.b' AS group_name) FROM dim_sample
        WHERE run_id < '8' AND hash(sample_id) % 4 = 0
        UNION ALL SELECT * REPLACE (NULL AS sample_id) FROM dim_sample WHERE run_id < '8'""",
    "fact_expression": """
        FROM fact_expression WHERE run_id >= '8' OR hash(gene_id, sample_id) % 97 > 0
        UNION ALL SELECT * REPLACE (
            if(gene_id % 3 = 0, NULL, gene_id) AS gene_id,
            if(gene_id % 5 = 0, NULL, sample_id) AS sample_id,
            [NULL, -4, 3000000000][1 + gene_id % 7 % 3] AS expression_value)
        FROM fact_expression WHERE run_id < '8' AND hash(sample_id, gene_id) % 41 = 0
        UNION ALL SELECT f.* REPLACE (n AS expression_value)
        FROM (FROM fact_expression ORDER BY ALL LIMIT 1) f, range(6000) t(n)""",
    "matrix_lines": """
        SELECT * REPLACE (if(run_id < '8' AND line_no % 17 = 0, line[:9], line) AS line)
        FROM matrix_lines
        UNION ALL VALUES ('blank', 1, ''), ('late', 1, chr(13)), ('late', 700, 'one'),
        ('late', 9000, 'x')""",
    "sheet_lines": "FROM sheet_lines UNION ALL VALUES ('sheet only', 1, 'Status')",
    "stage_results": """
        FROM stage_results UNION ALL FROM stage_results WHERE run_id < '8'
        UNION ALL SELECT run_id, stage, saved_at + INTERVAL 1 DAY, body || '{}' FROM stage_results
        UNION ALL SELECT run_id, upper(stage), saved_at, body FROM stage_results""",
}


@pytest.fixture(scope="module")
def damaged_tables(spark, small_tables, tmp_path_factory) -> str:
    """Write the small tables with ``CORRUPTION_SQL`` applied and many small random runs appended."""
    directory = tmp_path_factory.mktemp("damaged")
    random_rows = random_tables(seed=1)
    with connect(small_tables) as connection:
        for name in SCHEMAS:
            connection.register("drawn", arrow_table(name, random_rows.get(name, [])))
            query = CORRUPTION_SQL.get(name, f"FROM {name}")
            connection.execute(
                f"COPY ({query} UNION ALL FROM drawn) TO '{directory}/{name}.parquet'"
            )
    return str(directory)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(arrow_table(name, []), directory / f"{name}.parquet")
    return str(directory)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, tables, name):
    assert_matches_sql(QUERIES[name](spark, tables), STATEMENTS[name], tables)


@pytest.fixture
def large_input_paths(configure, monkeypatch) -> None:
    """Force small tables through the code paths used for large inputs."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(vectors, "FACTS_PER_BLOCK", 700)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.mark.parametrize(
    "name", [name for name in STATEMENTS if name != "dispersion_trend"]
)
def test_query_matches_sql_on_corrupted_tables(
    spark, damaged_tables, large_input_paths, name
):
    assert_matches_sql(
        QUERIES[name](spark, damaged_tables), STATEMENTS[name], damaged_tables
    )


@pytest.mark.parametrize(
    "name",
    [
        "curate_file_pairs",
        "reconcile_with_sources",
        "sql_gated_reports",
        "predict_cell_type",
        "sources_to_report",
    ],
)
def test_large_input_code_paths_match_default_results(
    spark, damaged_tables, request, name
):
    expected = QUERIES[name](spark, damaged_tables).toArrow()
    request.getfixturevalue("large_input_paths")
    assert_same_table(QUERIES[name](spark, damaged_tables).toArrow(), expected)


def test_dispersion_trend_on_corrupted_tables(spark, damaged_tables, large_input_paths):
    """Compare the fits with a Decimal reference, allowing a few ULPs of error per dispersion.

    Some random runs are so ill-conditioned that DuckDB itself is inaccurate in the ninth digit.
    """
    with connect(damaged_tables) as connection:
        replicates = connection.sql(expression_sql.REPLICATE_COUNTS).fetchall()
    points = defaultdict(list)
    for run_id, run_reads, run_samples, counts, totals in replicates:
        normalized = [
            Decimal(n * run_reads) / (total * run_samples)
            for n, total in zip(counts, totals)
        ]
        mean_count = mean(normalized)
        points[run_id].append(
            (1 / mean_count, (variance(normalized) - mean_count) / mean_count**2)
        )

    fits = rows_by_key(QUERIES["dispersion_trend"](spark, damaged_tables))
    assert {run_id: fit.points for run_id, fit in fits.items()} == {
        run_id: len(pairs) for run_id, pairs in points.items() if len(pairs) >= 3
    }
    for run_id, fit in fits.items():
        x, y = zip(*points[run_id])
        x_mean, x_variance = mean(x), pvariance(x)
        if x_variance < 1e-18:
            assert fit.intercept is fit.slope is None
            continue
        slope = mean((a - x_mean) * b for a, b in points[run_id]) / x_variance
        tolerance = 4 * math.ulp(max(map(abs, y))) / math.sqrt(x_variance)
        assert fit.slope == pytest.approx(float(slope), rel=1e-9, abs=1e-9 + tolerance)
        assert fit.intercept == pytest.approx(
            float(mean(y) - slope * x_mean), rel=1e-9, abs=1e-9
        )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_only_global_aggregate_rows(spark, empty_tables, name):
    has_global_aggregate = name in (
        "warehouse_counts",
        "approx_warehouse_profile",
        "approx_count_quantiles",
    )
    assert len(QUERIES[name](spark, empty_tables).collect()) == has_global_aggregate
