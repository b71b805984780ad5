"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from exprlake.llm import jaccard_join, queries, queries_sql
from exprlake.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
    similarity_join,
)
from exprlake.llm.set_tiles import SetTile
from tests.builders import sorted_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents,
    make_numbered_documents,
    edge_case_texts,
    generate_text,
    split_words,
)


def _shingles(texts: list[str | None], width: int) -> list[set]:
    return [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(ascii_lower(text)) for text in texts)
    ]


def brute_force(texts: list[str | None], width: int, threshold: str) -> list[tuple]:
    shingle_sets = _shingles(texts, width)
    labels = np.arange(len(shingle_sets))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and labels[i] != labels[j]
            and len(a & b) >= Fraction(threshold) * len(a | b)
        ):
            labels[labels == max(labels[[i, j]])] = min(labels[[i, j]])
    return [(n, len(shingles), labels[n]) for n, shingles in enumerate(shingle_sets)]


def _make_near_duplicates(seed: int) -> list[str]:
    """Generate chains of edited texts with many pairs near the threshold; many share a footer."""
    rng = random.Random(seed)
    footer = generate_text(0, 15).split()
    texts = [
        generate_text(n, rng.choice([3, 9, 40, 150]), 60).split() for n in range(1, 25)
    ]
    while len(texts) < 500:
        words = list(texts[rng.choice([0, 1, 2, rng.randrange(len(texts))])])
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            replacement = [f"x{rng.randrange(9)}"] * rng.randrange(2)
            words[pos : pos + rng.choice([0, 1, 1, 8])] = replacement
        texts.append(words + footer * (rng.random() < 0.15))
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5"), (3, "1")]
)
def test_components_match_brute_force_with_small_tiles(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "TILE_SETS", 7)
    monkeypatch.setattr(jaccard_join, "SIDE_SETS", 5)
    texts = _make_near_duplicates(seed=width)
    result = find_near_duplicate_components(
        make_numbered_documents(spark, texts), width, float(threshold)
    )
    assert sorted(map(tuple, result.collect())) == brute_force(texts, width, threshold)


@pytest.mark.parametrize(("width", "threshold"), [(4, "0.85"), (1, "0.5")])
def test_join_pairs_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "SIDE_SETS", 16)
    texts = [*_make_near_duplicates(seed=width), None, "", ""]
    shingle_sets = _shingles(texts, width)
    class_ids = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    n_links = np.zeros(len(shingle_sets), int)
    expected_pairs = []
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            n_links[[i, j]] += 1
            if (class_ids[i], class_ids[j]) == (i, j):
                expected_pairs.append((i, j, len(a & b) / len(a | b)))

    result = similarity_join(
        make_numbered_documents(spark, texts), width, float(threshold)
    )
    assert sorted(map(tuple, result.pairs.collect())) == expected_pairs
    expected_members = list(zip(range(len(texts)), class_ids, n_links))
    assert sorted(map(tuple, result.members.collect())) == expected_members


def test_join_counts_duplicate_rows_and_orders_null_ids_last(spark, either_join):
    rows = [
        (None, generate_text(1) + " x"),
        (7, generate_text(1)),
        (7, generate_text(1)),
        (3, None),
    ]
    result = similarity_join(make_documents(spark, rows))
    assert sorted_rows(result.pairs) == [(7, None, 56 / 57)]
    assert sorted_rows(result.members) == [
        (3, 3, 0),
        (7, 7, 2),
        (7, 7, 2),
        (None, None, 2),
    ]


def test_components_handle_edge_case_texts_and_pair_at_threshold(spark, either_join):
    words = generate_text(5, 24).split()
    texts = [
        *edge_case_texts(),
        *edge_case_texts(),
        "ONE",
        edge_case_texts()[-1] + " more",
    ]
    texts += [" ".join(words), " ".join(words[:20]), " ".join(words[5:])]
    result = sorted(
        map(
            tuple,
            find_near_duplicate_components(
                make_numbered_documents(spark, texts)
            ).collect(),
        )
    )
    assert result == brute_force(texts, 5, "0.8")
    assert [row[2] for row in result[-3:]] == [18, 18, 20]


def test_dedup_keeps_one_full_row_per_group_with_duplicate_and_null_ids(spark):
    a, b, c = (generate_text(seed) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (6, a + " x"),
        (5, b),
        (None, b),
        (None, c),
        (8, None),
        (8, None),
    ]
    docs = make_documents(spark, rows)
    components = sorted_rows(
        find_near_duplicate_components(docs), "doc_id", "component_id"
    )
    assert components == [(5, 5)] * 3 + [
        (6, 5),
        (8, 8),
        (8, 8),
        (None, 5),
        (None, None),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated) == sorted_rows(
        make_documents(spark, [rows[n] for n in (0, 3, 5, 6, 7)])
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_components(make_numbered_documents(spark, [])).count() == 0
    )
    assert [
        df.count() for df in similarity_join(make_numbered_documents(spark, []))
    ] == [0, 0]


@given(st.lists(st.sets(st.integers(-60, 60), min_size=1), min_size=2, max_size=5))
def test_bitmap_bounds_never_underestimate_overlap(sets):
    tile = SetTile(pa.array([sorted(elements) for elements in sets]))
    candidates = np.arange(1, len(sets))
    exact_overlaps = [len(sets[0] & sets[i]) for i in candidates]
    assert [tile.overlap(0, i) for i in candidates] == exact_overlaps
    assert (tile.overlap_bounds(0, candidates) >= exact_overlaps).all()


def test_near_duplicates_query_matches_sql(spark, tables, assert_matches_sql):
    assert_matches_sql(
        queries.near_duplicates(spark, tables), queries_sql.NEAR_DUPLICATES
    )
