"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Documents are compared by exact TF-IDF cosine similarity. Each term selected as predictive of the
label has its own dimension, and all other terms share one. Cosine similarity over the full
vocabulary mostly measures topic and language, which would drown out a few abusive words; the
shared dimension preserves their density in the document.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import count, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprlake.functions.arrays import flatten_lists, owners
from exprlake.functions.numbers import array_sum, coalesce_zero
from exprlake.llm.block_max import BlockMaxIndex
from exprlake.llm.boosted_trees import sigmoid
from exprlake.llm.sampling import bounded_sample, build_label_lookup, hash_uniform
from exprlake.llm.terms import count_terms, select_terms
from exprlake.llm.words import to_list_array, lengths_to_offsets
from exprlake.session import (
    broadcast_model,
    default_task_count,
    write_and_count,
    write_through,
)
from exprlake.skew import LookupTable

# Weight of a non-toxic pseudo-neighbour, so that a few distant neighbours cannot decide the vote.
_CALIBRATION_PRIOR = 0.25
_VOTE_DECIMALS = 3
_SEARCHES_PER_TASK = 100_000
_NEIGHBOURS_SCHEMA = "array<struct<doc_id: long, similarity: double, label: double>>"


@dataclass(frozen=True)
class KnnConfig:
    """Settings for scoring by a vote of the ``k`` nearest neighbours.

    ``max_terms``, ``strictness`` and ``min_odds_ratio`` are passed to :func:`select_terms`. Terms
    are selected from a seeded sample of at most ``max_labels`` labels, small enough to broadcast.
    The index holds a sample of at most ``max_examples`` labelled rows and ``max_postings`` postings
    in total, at 25 bytes per posting. IDF uses all documents, and calibration uses all labels.
    """

    k: int = 10
    max_terms: int = 20_000
    strictness: float = 1.0
    min_odds_ratio: float = 3.0
    max_labels: int = 500_000
    max_examples: int = 200_000
    max_postings: int = 1_000_000


def _normalized_tfidf(
    rows: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the L2-normalised TF-IDF vectors as arrays of row indices, terms and weights."""
    row_idx = owners(rows["terms"])
    terms = flatten_lists(rows["terms"])
    weights = (1 + np.log(flatten_lists(rows["counts"]))) * idf[terms]
    return (
        row_idx,
        terms,
        weights / np.sqrt(np.bincount(row_idx, np.square(weights)))[row_idx],
    )


def _serialize_vectors(
    rows: pa.Table | pa.RecordBatch, idf: np.ndarray
) -> Iterator[tuple[bytes, bytes]]:
    """Yield each row's terms and weights as bytes, for use as a deduplication or cache key."""
    row_idx, terms, weights = _normalized_tfidf(rows, idf)
    for start, end in pairwise(
        lengths_to_offsets(np.bincount(row_idx, minlength=len(rows))).tolist()
    ):
        yield terms[start:end].tobytes(), weights[start:end].tobytes()


class KnnIndex:
    """A ``k``-nearest-neighbour index over labelled term counts.

    Rows are clustered into blocks by their highest-weighted term. Only the first ``k`` copies of a
    vector are stored, since later copies always lose the tie-break.
    """

    def __init__(self, rows: pa.Table, idf: np.ndarray, k: int):
        occurrences = defaultdict(count)
        keep_mask = [
            next(occurrences[vector]) < k for vector in _serialize_vectors(rows, idf)
        ]
        rows = rows.filter(pa.array(keep_mask, pa.bool_()))
        row_idx, terms, weights = _normalized_tfidf(rows, idf)
        weight_order = np.lexsort((-weights, terms == len(idf) - 1, row_idx))
        top_entries = weight_order[np.searchsorted(row_idx, np.arange(len(rows)))]
        rows = rows.take(np.lexsort((-weights[top_entries], terms[top_entries])))
        self._ids = np.asarray(rows["doc_id"])
        self._labels = np.asarray(rows["label"])
        self._k = k
        self._idf = idf
        self._index = BlockMaxIndex(*_normalized_tfidf(rows, idf), len(idf))

    def nearest(self, rows: pa.RecordBatch) -> pa.Array:
        """Return the nearest examples for each row of term counts, most similar first."""

        def search(terms: bytes, weights: bytes) -> tuple:
            query = np.frombuffer(terms, np.int32), np.frombuffer(weights)
            return self._index.search(*query, self._k)

        results = list(starmap(cache(search), _serialize_vectors(rows, self._idf)))
        example_idx, similarities = map(np.concatenate, zip(*results))
        fields = [self._ids[example_idx], similarities, self._labels[example_idx]]
        neighbours = pa.StructArray.from_arrays(
            fields, ["doc_id", "similarity", "label"]
        )
        return to_list_array(neighbours, [len(hits) for hits, _ in results])


def _compute_idf(term_counts: DataFrame, n_docs: int, n_terms: int) -> np.ndarray:
    doc_counts = (
        term_counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    doc_freqs = np.bincount(
        np.asarray(doc_counts["term"]), np.asarray(doc_counts["count"]), n_terms
    )
    return 1 + np.log((1 + n_docs) / (1 + doc_freqs))


def _sample_examples(
    term_counts: DataFrame, labels: LookupTable, voting: KnnConfig
) -> pa.Table:
    """Sample labelled rows for the index, within ``max_examples`` and ``max_postings``.

    Rows are sampled first, so only about ``max_postings`` postings reach the unpartitioned window.
    """
    labelled = labels.join(term_counts.where(F.size("terms") > 0))
    n_rows, n_postings = labelled.agg(F.count("*"), F.sum(F.size("terms"))).first()
    row_budget = 1 + n_rows * voting.max_postings // (n_postings or 1)
    hash_cols = ["doc_id", "terms", "counts"]
    sample = bounded_sample(
        labelled, n_rows, min(voting.max_examples, row_budget), hash_cols
    )
    running_window = Window.orderBy(hash_uniform(*hash_cols)).rowsBetween(
        Window.unboundedPreceding, 0
    )
    sample = sample.withColumn("postings", F.sum(F.size("terms")).over(running_window))
    return sample.where(F.col("postings") <= voting.max_postings).toArrow()


def _with_neighbours(term_counts: DataFrame, n_docs: int, index: KnnIndex) -> DataFrame:
    broadcast_index = broadcast_model(term_counts.sparkSession, index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            neighbours = broadcast_index.value.nearest(batch)
            yield pa.record_batch({"doc_id": batch["doc_id"], "neighbours": neighbours})

    # Size partitions by row count: term counts are so compact that bytes do not reflect search cost.
    n_partitions = max(
        default_task_count(term_counts.sparkSession), n_docs // _SEARCHES_PER_TASK
    )
    repartitioned = term_counts.repartition(n_partitions)
    return repartitioned.mapInArrow(
        search, f"doc_id long, neighbours {_NEIGHBOURS_SCHEMA}"
    )


def _weighted_vote(neighbours: Column) -> Column:
    """Return the smoothed toxic fraction of the neighbours, weighted by squared cosine similarity."""

    def weighted_sum(value_fn) -> Column:
        return array_sum(
            F.transform(neighbours, lambda n: n.similarity**2 * value_fn(n))
        )

    return weighted_sum(lambda neighbour: neighbour.label) / (
        weighted_sum(lambda _: 1) + _CALIBRATION_PRIOR
    )


def fit_sigmoid(
    votes: np.ndarray, rows: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling and return the intercept and slope that map votes to toxicity log-odds.

    For each vote value, ``rows`` is the number of rows that received it and ``toxic_counts`` is
    the number of those that are toxic.
    """
    n_pos = toxic_counts.sum()
    n_neg = (rows - toxic_counts).sum()
    targets = toxic_counts * (n_pos + 1) / (n_pos + 2) + (rows - toxic_counts) / (
        n_neg + 2
    )
    design = np.column_stack([np.ones(len(votes)), votes])
    ridge = 1e-3

    def loss(coefs: np.ndarray) -> float:
        logits = design @ coefs
        return (
            rows @ np.logaddexp(0, logits)
            - targets @ logits
            + ridge * coefs @ coefs / 2
        )

    coefs = np.zeros(2)
    for _ in range(100):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (rows * probs - targets) + ridge * coefs
        hessian = (design.T * rows * probs * (1 - probs)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = min((coefs - step / 2**halvings for halvings in range(12)), key=loss)
        if np.abs(step).max() < 1e-9:
            break
    return coefs


def _calibrate(neighbours_df: DataFrame, labels: LookupTable, k: int) -> np.ndarray:
    """Fit Platt scaling to the leave-one-out votes of all labelled rows."""
    other_neighbours = F.slice(
        F.filter("neighbours", lambda n: n.doc_id != F.col("doc_id")), 1, k
    )
    vote = F.round(_weighted_vote(other_neighbours), _VOTE_DECIMALS).alias("vote")
    votes = labels.join(neighbours_df).select(vote, "label")
    vote_counts = (
        votes.groupBy("vote").agg(F.count("*"), coalesce_zero(F.sum("label"))).toArrow()
    )
    return fit_sigmoid(*map(np.asarray, vote_counts.sort_by("vote").columns))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    voting: KnnConfig = KnnConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a calibrated ``score`` from 0 to 1, and its ``evidence``.

    The evidence lists the ``doc_id``, ``similarity`` and ``label`` of the nearest examples. Ties
    are broken deterministically, so identical texts get identical scores. Texts with no terms,
    including null and empty ones, have no evidence and are scored as a vote of zero.

    Null labels are ignored and conflicting labels are averaged; with no labels, every score is 0.5.
    Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    label_lookup = build_label_lookup(labels, label_col)
    sample = bounded_sample(
        label_lookup.table, label_lookup.count, voting.max_labels, ["doc_id"]
    )
    sample = LookupTable(sample, ["doc_id"])
    vocabulary = select_terms(
        docs, sample, voting.max_terms, voting.strictness, voting.min_odds_ratio
    )
    term_counts, n_docs = write_and_count(count_terms(docs, vocabulary))
    idf = _compute_idf(term_counts, n_docs, len(vocabulary) + 1)
    index = KnnIndex(
        _sample_examples(term_counts, label_lookup, voting), idf, voting.k + 1
    )

    neighbours_df = write_through(_with_neighbours(term_counts, n_docs, index))
    intercept, slope = _calibrate(neighbours_df, label_lookup, voting.k).tolist()
    evidence = F.slice("neighbours", 1, voting.k)
    score = 1 / (1 + F.exp(-intercept - slope * _weighted_vote(evidence)))
    return neighbours_df.select(
        "doc_id", score.alias("score"), evidence.alias("evidence")
    )
