"""Tests for source mixing against a water-filling reference that uses exact fractions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from exprlake.llm import mixing, queries
from exprlake.llm.mixing import (
    MixtureConfig,
    cyclic_weights,
    fixed_weights,
    mix_documents,
    plan_mixture,
)
from tests.builders import sorted_rows
from tests.llm.corpus import make_documents, edge_case_texts, split_words


def _expected_targets(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_words = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        level = Fraction(
            remaining_words, sum(weights[source] for source in sizes.keys() - capped)
        )
        over_cap = {
            s for s in sizes.keys() - capped if level * weights[s] > 3 * sizes[s]
        }
        if not over_cap:
            return {
                s: 3 * sizes[s] if s in capped else level * weights[s] for s in sizes
            }
        capped |= over_cap


def _assert_standard_mixture(plan: list) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = _expected_targets(
        sizes, {source: 1 + n % 3 for n, source in enumerate(sorted_sources)}
    )
    for row in plan:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            row.copies <= 3
            and abs(row.copies - row.target / max(row.source_size, 1)) < 1
        )
    for source, target in targets.items():
        assert (
            abs(sampled_words[source] - target)
            <= max(r.size for r in plan if r.source == source) / 2
        )


def test_caps_cascade_and_skewed_source_is_split_into_ranges(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(mixing, "_DOCUMENTS_PER_RANGE", 50)
    rng = random.Random(0)
    counts = {"B": 900, "a": 3, "": 60, "é": 75, "￿": 110, "😀": 20, None: 200}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w " * rng.randrange(40), None, source) for n, source in enumerate(sources)
    ]
    docs = make_documents(spark, rows + [(None, None, None, "silent")])
    plan = plan_mixture(docs, queries.STANDARD_MIXTURE).collect()
    _assert_standard_mixture(plan)

    mixed = mix_documents(docs.repartition(7), queries.STANDARD_MIXTURE)
    assert mixed.columns == docs.columns
    planned_copies = +Counter({row.doc_id: row.copies for row in plan})
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies


def test_meets_targets_when_most_rows_are_duplicates(spark, either_join):
    rows = [(None, "the same again", lang, "a") for lang in ("de", "en") * 150]
    rows += [
        (n, "some other words here", None, source)
        for n, source in enumerate("abc" * 40)
    ]
    docs = make_documents(spark, rows)
    plan = plan_mixture(docs, queries.STANDARD_MIXTURE).collect()
    _assert_standard_mixture(plan)
    assert len(plan) == len(rows)
    assert {row.copies for row in plan if row.doc_id is None} == {0, 1}

    single_partition, multi_partition = (
        sorted_rows(mix_documents(docs.repartition(n), queries.STANDARD_MIXTURE))
        for n in (1, 7)
    )
    assert single_partition == multi_partition and len(single_partition) == sum(
        row.copies for row in plan
    )


def test_source_mixture_query_meets_targets(spark, tables):
    _assert_standard_mixture(queries.source_mixture(spark, tables).collect())


def test_seed_determines_fractional_epoch_sample(spark):
    docs = make_documents(spark, [(n, "two words") for n in range(100)])
    first, second = (
        sorted_rows(
            mix_documents(docs, MixtureConfig(cyclic_weights([1]), 1.5, seed=seed)),
            "doc_id",
        )
        for seed in (1, 2)
    )
    assert (
        first != second and len(first) == len(second) == 150 and len(set(first)) == 100
    )


def test_infeasible_budget_is_capped_at_max_epochs(spark):
    rows = [(1, text, None, None) for text in edge_case_texts() * 2] + [
        (2, "left out", None, "other")
    ]
    plan = plan_mixture(
        make_documents(spark, rows),
        MixtureConfig(fixed_weights({None: 1}), 9, max_epochs=2),
    )
    expected = [(n, len(split_words(text)), 2 * (n == 1)) for n, text, *_ in rows]
    assert sorted_rows(plan, "doc_id", "size", "copies") == sorted(expected, key=repr)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_has_zero_targets(spark, rows):
    plan = plan_mixture(make_documents(spark, rows), queries.STANDARD_MIXTURE)
    assert sorted_rows(plan, "target", "taken") == [(0.0, 0)] * len(rows)
