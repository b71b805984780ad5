"""Set similarity within a tile: a size filter, then a bitmap filter, then exact verification.

The bitmap bound follows Sandes, Teodoro and Melo (Information Systems, 2020).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exprlake.functions.arrays import ArrowLists, flatten_lists, owners
from exprlake.llm.words import lengths_to_offsets

_BITS_PER_ELEMENT = 4


class SetTile:
    """Sorted arrays of hashes, each with a bitmap signature in which every hash toggles one bit."""

    def __init__(self, sets: ArrowLists):
        self.sizes = np.asarray(pc.list_value_length(sets)).astype(np.int64)
        self._elements, self._offsets = flatten_lists(sets), lengths_to_offsets(
            self.sizes
        )
        num_words = 1 + _BITS_PER_ELEMENT * int(self.sizes.max()) // 64
        word_idx, bit_idx = np.divmod(self._elements % (64 * num_words), 64)
        bitmaps = np.zeros(len(sets) * num_words, np.int64)
        np.bitwise_xor.at(bitmaps, owners(sets) * num_words + word_idx, 1 << bit_idx)
        self._bitmaps = bitmaps.view(np.uint64).reshape(-1, num_words)

    def overlap_bounds(self, idx: int, others: np.ndarray) -> np.ndarray:
        """Return overlap upper bounds: each differing bit implies an element in only one set."""
        hamming_dist = np.bitwise_count(self._bitmaps[others] ^ self._bitmaps[idx]).sum(
            1, np.int64
        )
        return (self.sizes[idx] + self.sizes[others] - hamming_dist) // 2

    def overlap(self, idx: int, other: int) -> int:
        """Return the exact intersection size of two sets."""
        a, b = (
            self._elements[self._offsets[i] : self._offsets[i + 1]]
            for i in (idx, other)
        )
        return np.count_nonzero(a.take(a.searchsorted(b), mode="clip") == b)

    def candidates(
        self, idx: int, others: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple]:
        """Return (index, minimum overlap) for each set that passes the size and bitmap filters."""
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        min_overlaps = -(
            -numerator * (self.sizes[idx] + self.sizes[others]) // denominator
        )
        mask = min_overlaps <= np.minimum(self.sizes[idx], self.sizes[others])
        mask[mask] = self.overlap_bounds(idx, others[mask]) >= min_overlaps[mask]
        return zip(others[mask].tolist(), min_overlaps[mask].tolist())

    def connect(
        self, labels: np.ndarray, threshold: Fraction, split: int | None = None
    ) -> None:
        """Update ``labels`` in place so each connected component takes its smallest label.

        With ``split``, sets before that index are compared only with sets at or after it. Pairs
        that already share a label are skipped, so a tile of near-duplicates takes linear time.
        """
        for idx in range(split or len(labels) - 1):
            start = split or idx + 1
            others = start + np.flatnonzero(labels[start:] != labels[idx])
            if not len(others):
                continue
            for other, min_overlap in self.candidates(idx, others, threshold):
                if (
                    labels[idx] != labels[other]
                    and self.overlap(idx, other) >= min_overlap
                ):
                    new_label, old_label = sorted((labels[idx], labels[other]))
                    labels[labels == old_label] = new_label


def find_tile_components(threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Add each node's component ``root``, which is the ``leader`` if the component contains it.

    Only nodes in a ``divided`` group retain their shingles, for later cross-tile comparisons.
    """
    tile = tile.take(np.argsort(np.asarray(pc.not_equal(tile["node"], tile["leader"]))))
    labels = np.arange(len(tile))
    SetTile(tile["shingles"]).connect(labels, threshold)
    with_roots = tile.append_column("root", tile["node"].take(labels)).drop_columns(
        "shingles"
    )
    shingles = pc.if_else(
        tile["divided"], tile["shingles"], pa.scalar(None, tile["shingles"].type)
    )
    return with_roots.append_column("shingles", shingles)


def link_across(threshold: Fraction, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return edges that merge the component roots of similar nodes in ``left`` and ``right``."""
    tile = pa.concat_tables(side.select(["root", "shingles"]) for side in (left, right))
    roots, labels = np.unique(tile["root"], return_inverse=True)
    old_labels = labels.copy()
    SetTile(tile["shingles"]).connect(labels, threshold, split=len(left))
    return pa.table({"node": roots[old_labels], "root": roots[labels]}).filter(
        old_labels != labels
    )


def list_links(threshold: Fraction, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return every edge from a left node to a right node with a larger id, with its similarity."""
    combined = pa.concat_tables(
        side.select(["node", "shingles"]) for side in (left, right)
    )
    nodes = np.asarray(combined["node"])
    tile = SetTile(combined["shingles"])

    def iter_edges() -> Iterator[tuple]:
        for idx in range(len(left)):
            others = len(left) + np.flatnonzero(nodes[len(left) :] > nodes[idx])
            for other, min_overlap in tile.candidates(idx, others, threshold):
                if (overlap := tile.overlap(idx, other)) >= min_overlap:
                    yield idx, other, overlap

    a, b, overlaps = np.fromiter(iter_edges(), np.dtype((np.int64, 3))).T
    similarity = overlaps / (tile.sizes[a] + tile.sizes[b] - overlaps)
    return pa.table({"a": nodes[a], "b": nodes[b], "similarity": similarity})
