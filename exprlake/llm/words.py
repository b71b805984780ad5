"""Whitespace tokenisation and helpers for processing text in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import owners

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

# 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 4 MB unless already configured, and return ``df``.

    With Spark's default of 64 MB, every running task holds several copies of a batch off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split flat values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def bounded_slices(sizes: np.ndarray | pa.Array, limit: int) -> list[slice]:
    """Group consecutive items into slices of total size about ``limit``, never splitting an item."""
    slice_ids = lengths_to_offsets(np.asarray(sizes))[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(slice_ids)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``limit`` bytes in its ``text`` column."""
    for batch in filter(len, batches):
        yield from (
            batch[row_slice]
            for row_slice in bounded_slices(pc.binary_length(batch["text"]), limit)
        )


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``kernel`` to slices of sanitised text in an Arrow UDF that returns ``return_type``."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = bounded_slices(pc.binary_length(texts), SLICE_BYTES)
        return pa.concat_arrays([kernel(texts[row_slice]) for row_slice in slices])

    # Marked nondeterministic so that the optimiser never copies the UDF into a filter and runs it twice.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        sanitize_text(text)
    )


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, dictionary-encoded as ``codes`` into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenise texts on the same whitespace as :data:`WORD_PATTERN`."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        is_word = np.asarray(pc.binary_length(tokens.flatten())) > 0
        row_idx = owners(tokens)[is_word]
        counts = np.bincount(row_idx, minlength=len(texts))
        return cls(
            encoded.dictionary, np.asarray(encoded.indices)[is_word], row_idx, counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, stable across tasks."""
        distinct_words = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive word hashes."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows += hashes[offset : offset + len(windows)]
        windows *= _HASH_MULTIPLIER
        windows ^= windows >> np.uint64(32)
    return windows
