"""Term extraction and supervised feature selection.

A term is a lowercased alphanumeric token. Longer tokens also produce a stem term (a prefix followed
by ``*``), so that inflections and compounds share a feature.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import as_lists, owners
from exprlake.functions.numbers import coalesce_zero
from exprlake.llm.shingles import compute_shingle_sets
from exprlake.llm.words import (
    TokenizedTexts,
    with_small_arrow_batches,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    sanitize_text,
    expand_ranges,
    rebatch_by_text_size,
)
from exprlake.session import write_and_count, write_through
from exprlake.skew import LookupTable, adaptive_skew_join

STEM_CHARS = 5
_MINHASH_SKETCH_SIZE = 3


class TermCounts(NamedTuple):
    """Sparse document-term counts: ``owners`` indexes the texts and ``codes`` indexes ``terms``."""

    terms: pa.Array
    owners: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> Self:
        """Count the terms in each text. Out-of-vocabulary terms map to ``len(vocabulary)``."""
        words = TokenizedTexts.of(texts)
        token_lists = pc.split_pattern_regex(
            pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+"
        )
        tokens = token_lists.flatten().cast(pa.string())
        lengths = np.asarray(pc.utf8_length(tokens))
        stems = pc.utf8_slice_codeunits(
            tokens.filter(lengths > STEM_CHARS), 0, STEM_CHARS
        )
        stems = pc.binary_join_element_wise(stems, "*", "")
        terms = pa.concat_arrays([tokens.filter(lengths > 0), stems])
        word_idx = np.concatenate(
            [owners(token_lists)[lengths > cutoff] for cutoff in (0, STEM_CHARS)]
        )

        vocabulary = pc.unique(terms) if vocabulary is None else vocabulary
        term_codes = np.asarray(
            pc.index_in(terms, vocabulary).fill_null(len(vocabulary))
        )
        terms_per_word = np.bincount(word_idx, minlength=len(words.vocabulary))
        positions = expand_ranges(
            lengths_to_offsets(terms_per_word)[words.codes], terms_per_word[words.codes]
        )
        text_idx = np.repeat(words.owners, terms_per_word[words.codes])
        pairs, counts = np.unique(
            text_idx << 32 | term_codes[np.argsort(word_idx)][positions],
            return_counts=True,
        )
        return cls(vocabulary, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _minhash_sketches(texts: pa.Array) -> pa.Array:
    """Return each text's smallest shingle hashes. Near-duplicates very likely share one."""
    shingles, sizes = compute_shingle_sets(texts, width=5)
    ranks = np.minimum(np.arange(_MINHASH_SKETCH_SIZE), sizes[:, None] - 1)
    positions = np.where(
        ranks >= 0, lengths_to_offsets(sizes)[:-1, None] + ranks, len(shingles)
    )
    return as_lists(np.append(shingles, 0)[positions])


def _weighted_labels(docs: DataFrame, labels: LookupTable) -> LookupTable:
    """Weight labelled documents so a group of exact or near-duplicates counts as one example."""
    minhashes = map_texts(_minhash_sketches, "text", "array<long>").alias("marks")
    minhash_df = write_through(labels.join(docs).select("doc_id", "label", minhashes))
    minhash_df = minhash_df.select(
        "doc_id", "label", F.explode(F.array_distinct("marks")).alias("mark")
    )
    group_sizes_df = adaptive_skew_join(
        minhash_df, minhash_df.groupBy("mark").count(), ["mark"]
    )
    weights = group_sizes_df.groupBy("doc_id", "label").agg(
        (1 / F.max("count")).alias("weight")
    )
    return LookupTable(weights, ["doc_id"])


def _count_terms_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        term_counts = TermCounts.of(batch["text"])
        sums = {
            label: np.bincount(
                term_counts.codes,
                np.asarray(batch[label])[term_counts.owners],
                len(term_counts.terms),
            )
            for label in ("yes", "no")
        }
        sums = {label: values.astype(np.int64) for label, values in sums.items()}
        yield pa.record_batch({"term": term_counts.terms, **sums})


def _likelihood_ratio(
    pos: Column, neg: Column, total_pos: float, total_neg: float
) -> Column:
    """Compute the G statistic of a term's 2x2 table (Dunning, Computational Linguistics, 1993)."""

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(coalesce_zero(x * F.log(F.try_divide(x, a + b))) for x in (a, b))

    alt_log_likelihood = log_likelihood(pos, neg) + log_likelihood(
        total_pos - pos, total_neg - neg
    )
    return 2 * (alt_log_likelihood - log_likelihood(F.lit(total_pos), F.lit(total_neg)))


def select_terms(
    docs: DataFrame,
    labels: LookupTable,
    max_terms: int,
    strictness: float,
    min_odds_ratio: float,
) -> pa.Array:
    """Select up to ``max_terms`` terms associated with the label, using all labelled rows.

    A term's G statistic must be at least ``strictness * 2 * log(n_terms)``, where
    ``2 * log(n_terms)`` is roughly the largest value expected by chance. With many labels even
    the most common words pass that test, so a term must also have an odds ratio of at least
    ``min_odds_ratio`` in either direction.
    """
    # Sum weights as fixed-point integers so the result does not depend on summation order.
    scale = 1_000_000
    weights = _weighted_labels(with_small_arrow_batches(docs), labels)
    weight_cols = [
        F.round(scale * F.col("weight") * fraction).cast("long").alias(label)
        for label, fraction in (("yes", F.col("label")), ("no", 1 - F.col("label")))
    ]
    sums = [
        (coalesce_zero(F.sum(label)) / scale).alias(label) for label in ("yes", "no")
    ]
    texts = weights.join(docs).select(sanitize_text().alias("text"), *weight_cols)
    counts_df = texts.mapInArrow(
        _count_terms_by_label, "term string, yes long, no long"
    )
    counts_df, n_terms = write_and_count(counts_df.groupBy("term").agg(*sums))

    totals = weights.join(docs.select("doc_id")).select(*weight_cols).agg(*sums).first()
    g_statistic = _likelihood_ratio(F.col("yes"), F.col("no"), *totals)
    pos_odds, neg_odds = (
        (F.col(label) + 0.5) / (totals[label] - F.col(label) + 0.5)
        for label in ("yes", "no")
    )
    selected_df = counts_df.where(
        g_statistic >= strictness * 2 * math.log(max(n_terms, 1))
    )
    selected_df = selected_df.where(
        F.greatest(pos_odds / neg_odds, neg_odds / pos_odds) >= min_odds_ratio
    )
    selected_df = selected_df.orderBy(g_statistic.desc(), "term").limit(max_terms)
    return (
        selected_df.select("term").toArrow()["term"].combine_chunks().cast(pa.string())
    )


def count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each row's ``doc_id``, its ``terms`` as ascending codes, and their ``counts``."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            term_counts = TermCounts.of(batch["text"], vocabulary)
            sizes = np.bincount(term_counts.owners, minlength=len(batch))
            list_columns = (
                to_list_array(x.astype(np.int32), sizes)
                for x in (term_counts.codes, term_counts.counts)
            )
            yield pa.record_batch(
                [batch["doc_id"], *list_columns], ["doc_id", "terms", "counts"]
            )

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return texts.mapInArrow(
        vectorize_batches, "doc_id long, terms array<int>, counts array<int>"
    )
