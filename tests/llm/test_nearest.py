"""Tests for approximate nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from exprlake.llm import nearest, queries
from exprlake.llm.nearest import SearchConfig, measure_recall, find_nearest_neighbours
from exprlake.llm.stable_hashing import HashFamily
from exprlake.llm.tables import SCHEMAS
from tests.builders import sorted_rows, table


def _make_embeddings(spark, rows):
    return table(spark, SCHEMAS["embeddings"], rows).withColumn(
        "vector", F.lit("extra")
    )


def _recall(neighbours, points: np.ndarray) -> float:
    """Return recall@10, asserting that each query has 10 sorted results with exact distances."""
    rows_by_query, hits = {}, 0
    for row in sorted(neighbours.collect()):
        rows_by_query.setdefault(row.query_id, []).append(row)
    assert list(rows_by_query) == list(range(0, len(points), 100))
    for query_id, rows in rows_by_query.items():
        distances = np.linalg.norm(points.astype(float) - points[query_id], axis=1)
        distances[query_id] = np.inf
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row.score, row.vec_id))
        assert [r.score for r in rows] == pytest.approx(
            distances[[r.vec_id for r in rows]], 1e-12
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(rows_by_query))


def test_recall_on_embeddings_table(spark, tables):
    embeddings = pq.read_table(f"{tables}/embeddings.parquet").sort_by("vec_id")
    points = np.array(embeddings["embedding"].to_pylist())
    assert _recall(queries.embedding_neighbours(spark, tables), points) >= 0.9


def test_recall_with_clusters_outliers_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(nearest, "_CELL_VECTORS", 200)
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6000)] * 5
    points = (points + rng.normal(size=points.shape)).astype(np.float32)
    points[::3], points[100] = points[0], 500
    embeddings = _make_embeddings(spark, list(enumerate(points.tolist())))
    neighbours = find_nearest_neighbours(embeddings, F.col("vec_id") % 100 == 0).cache()
    assert _recall(neighbours, points) >= 0.95
    assert measure_recall(embeddings, neighbours) == pytest.approx(
        _recall(neighbours, points)
    )


def test_probes_are_ordered_and_match_estimated_success_rate():
    rng, radius = np.random.default_rng(2), 1.0
    family = HashFamily.draw(512, 3, 12, 4.0, seed=0)
    query = rng.normal(size=512)
    probes = family.probes(query, radius, 1024)
    num_probes = np.argmax(probes.success >= 0.9) + 1

    def measure_hit_rate(distance: float) -> float:
        directions = rng.normal(size=(4000, 512))
        buckets = family.buckets(
            query + distance * directions / np.linalg.norm(directions, axis=1)[:, None]
        )
        return (
            (buckets[:, probes.tables[:num_probes]] == probes.buckets[:num_probes])
            .any(axis=1)
            .mean()
        )

    assert probes.buckets[0] == family.buckets(query[None])[0, probes.tables[0]]
    assert measure_hit_rate(radius) == pytest.approx(0.9, abs=0.04)
    assert measure_hit_rate(4 * radius) < 0.05


def test_handles_edge_case_rows_and_ties(spark, either_join):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 2.0]),
        (9, [1.0, 2.0]),
        (-4, [1.0, -2.0]),
        (3, [1.0]),
    ]
    rows += [
        (None, [1.0, 0.0]),
        *((100 * n, v) for n, v in enumerate(invalid_vectors, start=1)),
    ]
    neighbours = find_nearest_neighbours(
        _make_embeddings(spark, rows), F.col("vec_id") % 100 == 0, SearchConfig(k=5)
    )
    assert sorted_rows(neighbours) == [(0, 1, 3, 0.0), (0, 2, -4, 2.0), (0, 3, 9, 2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        find_nearest_neighbours(_make_embeddings(spark, rows), F.lit(True)).count() == 0
    )
