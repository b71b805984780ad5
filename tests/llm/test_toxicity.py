"""Tests for k-nearest-neighbour toxicity scoring. The abusive words here are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprlake.llm import queries
from exprlake.llm.block_max import BlockMaxIndex
from exprlake.llm.boosted_trees import sigmoid
from exprlake.llm.sampling import build_label_lookup
from exprlake.llm.tables import read_table
from exprlake.llm.terms import select_terms
from exprlake.llm.toxicity import KnnConfig, fit_sigmoid, score_toxicity
from tests.builders import rows_by_key, sorted_rows, table
from tests.llm.corpus import (
    make_documents,
    make_numbered_documents,
    edge_case_texts,
    generate_text,
)

INSULTS = ["grobnik", "Grobniks!", "zarf", "(plonker)"]


def _labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def _make_text(seed: int) -> str:
    insults = random.Random(seed).choices(INSULTS, k=3) if seed % 4 == 0 else []
    return " ".join([generate_text(seed), *insults])


def test_block_max_index_returns_exact_top_k_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 5, (6000, 30)) ** 4 * (rng.random((6000, 30)) < 0.02) / 256
    index = BlockMaxIndex(*np.nonzero(matrix), matrix[matrix > 0], 31)
    scored_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda blocks, *args: scored_blocks.extend(blocks)
        or original_score(blocks, *args),
    )
    for size in rng.integers(1, 5, 100):
        terms = np.sort(rng.choice(30, size, replace=False))
        weights = 0.5 ** np.arange(size)
        dot_products = matrix[:, terms] @ weights
        rows, scores = index.search(terms, weights, 5)
        assert rows.tolist() == np.argsort(-dot_products, kind="stable")[:5].tolist()
        assert scores.tolist() == dot_products[rows].tolist()
    assert len(scored_blocks) < 0.3 * 100 * 6000 / 32
    assert len(index.search(np.array([30]), np.ones(1), 5)[0]) == 0


def test_evidence_matches_exact_cosine_similarity_over_labelled_vocabulary(spark):
    texts = [_make_text(n) for n in range(60)]
    counts = [
        Counter(words + [word[:5] + "*" for word in words if len(word) > 5])
        for words in (re.findall("[a-z]+", text.lower()) for text in texts)
    ]
    vocabulary = sum(counts[:40], Counter())
    counts = [
        Counter(term if term in vocabulary else "" for term in c.elements())
        for c in counts
    ]
    doc_frequencies = Counter(term for terms in counts for term in terms)
    idf = {term: 1 + math.log(61 / (1 + n)) for term, n in doc_frequencies.items()}
    vectors = np.array(
        [[c[t] and (1 + math.log(c[t])) * idf[t] for t in idf] for c in counts]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    labels = _labels(spark, [(n, int(n % 4 == 0)) for n in range(40)])
    all_terms_config = KnnConfig(k=3, strictness=-1, min_odds_ratio=0)
    scored = score_toxicity(
        make_numbered_documents(spark, texts), labels, voting=all_terms_config
    )
    for row in scored.collect():
        cosines = vectors[:40] @ vectors[row.doc_id]
        assert [n.similarity for n in row.evidence] == pytest.approx(
            sorted(cosines)[:-4:-1]
        )
        assert all(
            n.similarity == pytest.approx(cosines[n.doc_id]) for n in row.evidence
        )


def test_scores_edge_case_rows_with_bounded_index(spark, either_join):
    texts = [_make_text(n) for n in range(400)] + edge_case_texts()
    docs = make_documents(spark, [*enumerate(texts), (None, texts[4])])
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [(0, 0), (1, None), (None, 1)]
    config = KnnConfig(max_examples=50, max_postings=100)
    scored = rows_by_key(
        score_toxicity(docs, _labels(spark, labels), voting=config), "doc_id"
    )
    assert all((scored[n].score >= 0.5) == (n % 4 == 0) for n in range(300, 400))
    assert all(0 < scored[n].score < 0.5 for n in range(400, len(texts)))
    assert scored[None][1:] == scored[4][1:]
    assert len({n.doc_id for row in scored.values() for n in row.evidence}) <= 50


def test_excludes_significant_term_below_min_odds_ratio(spark):
    is_toxic = F.col("id") % 2 == 0
    doc_id = F.col("id").alias("doc_id")
    common_term = F.when(F.col("id") % 101 < F.when(is_toxic, 60).otherwise(50), "the")
    text = F.concat_ws(" ", "id", common_term, F.when(is_toxic, "zarf")).alias("text")
    docs = spark.range(20_000).select(doc_id, text, is_toxic.cast("int").alias("toxic"))
    label_lookup = build_label_lookup(docs, "toxic")
    assert select_terms(docs, label_lookup, 9, 1, min_odds_ratio=1).to_pylist() == [
        "zarf",
        "the",
    ]
    assert select_terms(docs, label_lookup, 9, 1, min_odds_ratio=3).to_pylist() == [
        "zarf"
    ]


def test_handles_empty_labels_and_empty_input(spark):
    duplicate_docs = make_documents(spark, [(1, "text")] * 2)
    assert (
        sorted_rows(score_toxicity(duplicate_docs, _labels(spark, [])))
        == [(1, 0.5, [])] * 2
    )
    assert (
        score_toxicity(
            make_numbered_documents(spark, []), _labels(spark, [(1, 1)])
        ).count()
        == 0
    )


def test_calibration_recovers_known_sigmoid_parameters():
    votes = np.linspace(0, 1, 11)
    row_counts = np.full(11, 1e6)
    toxic_counts = row_counts * sigmoid(7 * votes - 3)
    assert fit_sigmoid(votes, row_counts, toxic_counts) == pytest.approx(
        [-3, 7], abs=1e-3
    )


def test_held_out_accuracy(spark, large_tables):
    scored = queries.toxicity_scores(spark, large_tables).where("held_out")
    by_label = scored.join(read_table(spark, large_tables, "labels"), "doc_id").groupBy(
        "toxic"
    )
    accuracy = dict(by_label.agg(F.expr("avg(int(predicted = toxic))")).collect())
    assert accuracy[0] >= 0.99 and accuracy[1] >= 0.85
