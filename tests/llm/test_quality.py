"""Tests for text statistics, adaptive quality rules and the quality classifier."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprlake.llm import queries, queries_sql
from exprlake.llm.boosted_trees import BoostingConfig, TreeEnsemble, sigmoid
from exprlake.llm.quality_classifier import classify_quality
from exprlake.llm.quality_rules import (
    filter_documents,
    evaluate_documents,
    fit_fences,
    sketch_documents,
)
from exprlake.llm.quantile_sketch import (
    build_sketches,
    merge_sketches,
    estimate_quantiles,
)
from exprlake.llm.tables import read_table
from tests.builders import rows_by_key, sorted_rows, table
from tests.llm.corpus import (
    make_documents,
    make_numbered_documents,
    edge_case_texts,
    generate_text,
    split_words,
)


def _make_corrupted_text(seed: int) -> str:
    """Generate low-quality text by inserting a symbol before every space."""
    return generate_text(seed).replace(" ", "| ")


def _expected_base_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_counts_on_edge_case_texts(spark):
    texts = [
        *edge_case_texts(),
        "a <b>\n \na <b>\n \na <b>\r",
        "x " * 8,
        "x " * 9,
        generate_text(1) * 2,
    ]
    results = rows_by_key(
        evaluate_documents(make_numbered_documents(spark, texts)), "doc_id"
    )
    for doc_id, text in enumerate(texts):
        counts = _expected_base_counts(text)
        assert results[doc_id][1:6] == counts
        assert results[doc_id].base_failed == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (results[doc_id].base_failed and results[doc_id].kept)


def test_base_counts_match_sql(spark, tables, assert_matches_sql):
    assert_matches_sql(
        queries.quality_verdicts(spark, tables), queries_sql.BASE_QUALITY_COUNTS
    )


def test_identical_text_is_evaluated_against_per_group_thresholds(spark, either_join):
    rows = [(n, generate_text(n), "en", "books") for n in range(200)]
    rows += [(200 + n, _make_corrupted_text(n), None, None) for n in range(60)]
    groups_by_id = {
        -1: ("en", "books"),
        -2: (None, None),
        -3: (None, "rare"),
        -4: ("rare", "rare"),
    }
    docs = make_documents(
        spark,
        rows
        + [(n, _make_corrupted_text(999), *group) for n, group in groups_by_id.items()],
    )
    results = rows_by_key(evaluate_documents(docs), "doc_id")
    assert {n for n, row in results.items() if not row.kept} == {-1, -4}
    assert "symbols" in results[-1].broken_rules
    assert sorted_rows(filter_documents(docs)) == sorted_rows(
        docs.where("doc_id NOT IN (-1, -4)")
    )


def test_fences_from_merged_batch_sketches_match_full_dataset(spark):
    docs = make_numbered_documents(spark, [generate_text(n, 20 + n) for n in range(80)])
    first_sketches, second_sketches = (
        sketch_documents(docs.where(predicate))
        for predicate in ("doc_id < 9", "doc_id >= 9")
    )
    merged = fit_fences(first_sketches.union(second_sketches))
    expected = fit_fences(sketch_documents(docs))
    assert sorted_rows(merged.table) == sorted_rows(expected.table)


def test_merged_quantiles_are_within_one_percent(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 4, 3000), np.zeros(500))
    df = table(
        spark, "part long, value double", [(n % 7, v) for n, v in enumerate(values)]
    )
    sketches = build_sketches(df, ["part"], "value").withColumn("all", F.lit(0))
    probabilities = {"low": 0.1, "median": 0.5, "top": 0.99}
    estimates = estimate_quantiles(
        merge_sketches(sketches, ["all"]), ["all"], probabilities
    ).first()
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert estimates[1:] == pytest.approx((3500, *exact), rel=0.01)


def test_ensemble_learns_xor_and_matches_recursive_traversal():
    rows = np.random.default_rng(0).normal(size=(4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.2)).astype(float)
    model = TreeEnsemble.fit(rows[:3000], labels[:3000], BoostingConfig(trees=30))
    assert ((model.predict(rows[3000:]) >= 0.5) == labels[3000:]).mean() > 0.97

    def traverse(tree: int, row: np.ndarray, node: int = 0) -> float:
        if node >= model.features.shape[1]:
            return model.leaves[tree, node - model.features.shape[1]]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse(tree, row, 2 * node + 1 + goes_right)

    logits = [
        model.baseline + sum(traverse(tree, row) for tree in range(30))
        for row in rows[:50]
    ]
    assert model.predict(rows[:50]) == pytest.approx(sigmoid(np.array(logits)))


def test_held_out_accuracy(spark, tables):
    scored = queries.quality_scores(spark, tables).where("held_out")
    by_label = scored.join(read_table(spark, tables, "labels"), "doc_id").groupBy(
        "quality"
    )
    assert all(
        row[1] >= 0.9
        for row in by_label.agg(F.expr("avg(int(predicted = quality))")).collect()
    )


def test_scores_edge_case_rows_from_bounded_sample_regardless_of_partitioning(
    spark, either_join
):
    texts = [
        generate_text(n) if n % 2 else _make_corrupted_text(n) for n in range(200)
    ] + edge_case_texts()
    docs = make_documents(
        spark, [*enumerate(texts), (None, texts[1]), (None, texts[1])]
    )
    labels = [(n, n % 2) for n in range(150)] + [(0, 1), (1, None), (None, 0), (999, 1)]
    labels = table(spark, "doc_id long, quality int", labels)
    scores = sorted_rows(classify_quality(docs, labels, max_examples=60))
    assert scores == sorted_rows(
        classify_quality(docs.repartition(5), labels, max_examples=60)
    )
    assert len(scores) == len(texts) + 2 and all(0 <= score <= 1 for _, score in scores)
    scores = dict(scores)
    assert all((scores[n] >= 0.5) == n % 2 for n in range(150, 200))
    assert scores[None] == scores[1] and scores[200] == scores[201]


def test_handles_empty_labels_and_empty_input(spark):
    empty_labels = table(spark, "doc_id long, quality int", [])
    empty_docs = make_numbered_documents(spark, [])
    assert sorted_rows(
        classify_quality(make_numbered_documents(spark, ["text"]), empty_labels)
    ) == [(0, 0.5)]
    assert (
        classify_quality(empty_docs, empty_labels).count()
        == evaluate_documents(empty_docs).count()
        == 0
    )
