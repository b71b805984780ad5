"""Word, line, character and repetition counts used to assess text quality."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from exprlake.functions.arrays import owners
from exprlake.llm.words import (
    TokenizedTexts,
    map_texts,
    lengths_to_offsets,
    expand_ranges,
    window_hashes,
)

REPEAT_WINDOW = 8

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of eight that occurs twice or more, the first time included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_doubled_words": "words that equal the word before",
    "n_upper_words": "words of two or more characters whose letters are all capitals",
    "n_digits": "ASCII digits",
    "n_punctuation": "ASCII punctuation characters",
    "n_stops": "full stops, question marks and exclamation marks",
}

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
    "n_stops": ".?!",
}


def _character_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    histograms = np.zeros((len(texts), 256), np.int64)
    for histogram, text in zip(histograms, texts):
        histogram += np.bincount(
            np.frombuffer(text.as_buffer(), np.uint8), minlength=256
        )
    return {
        name: histograms[:, list(chars.encode())].sum(axis=1)
        for name, chars in _CHARACTER_CLASSES.items()
    }


def _count_codes_per_text(
    text_idx: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, code) pair."""
    pairs, occurrences = np.unique((text_idx << 32) | codes, return_counts=True)
    return pairs >> 32, occurrences


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_trim_whitespace(lines.flatten()))) > 0
    )
    codes = np.asarray(pc.dictionary_encode(lines.flatten()).indices)[has_word]
    text_idx = owners(lines)[has_word]
    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct = np.bincount(
        _count_codes_per_text(text_idx, codes)[0], minlength=len(texts)
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text."""
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = expand_ranges(lengths_to_offsets(words.counts)[:-1], n_windows)
    hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[starts]
    is_covered = np.zeros(len(words.codes), bool)
    for start, end in pairwise(lengths_to_offsets(n_windows).tolist()):
        sorted_hashes = np.sort(hashes[start:end])
        duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if len(duplicates):
            duplicate_starts = starts[start:end][np.isin(hashes[start:end], duplicates)]
            for offset in range(REPEAT_WINDOW):
                is_covered[duplicate_starts + offset] = True
    return is_covered


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts.of(texts)
    lengths = np.asarray(pc.utf8_length(words.vocabulary))
    is_upper = np.asarray(pc.utf8_is_upper(words.vocabulary)) & (lengths > 1)
    is_doubled = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    text_idx, occurrences = _count_codes_per_text(words.owners, words.codes)
    max_occurrences = np.zeros(len(texts), np.int64)
    np.maximum.at(max_occurrences, text_idx, occurrences)
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths[words.codes]),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_distinct_words": np.bincount(text_idx, minlength=len(texts)),
        "n_top_word": max_occurrences,
        "n_doubled_words": words.total(is_doubled),
        "n_upper_words": words.total(is_upper[words.codes]),
    }


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    counts = _word_counts(texts) | _line_counts(texts) | _character_counts(texts)
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNTS], list(COUNTS)
    )


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of all :data:`COUNTS` for the full text, all 0 if it is null or empty."""
    return map_texts(
        _compute_statistics, text, ", ".join(f"{name} long" for name in COUNTS)
    )
