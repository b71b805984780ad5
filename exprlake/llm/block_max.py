"""Exact top-k inner product search with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

import numpy as np

from exprlake.llm.words import lengths_to_offsets, expand_ranges

BLOCK_ROWS = 32
_FIRST_WAVE_BLOCKS = 8


class BlockMaxIndex:
    """Inverted index of sparse, non-negative vectors that stores each term's max weight per block.

    A block is a range of rows, and a run is the postings of one term within one block. Upper
    bounds are tightest when similar rows have adjacent row IDs.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        order = np.lexsort((rows, terms))
        terms, (blocks, row_offsets) = terms[order], np.divmod(rows[order], BLOCK_ROWS)
        self._seats = row_offsets.astype(np.uint8)
        self._weights = weights[order]
        self._n_blocks = int(blocks.max(initial=0)) + 1

        run_starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_offsets = np.append(run_starts, len(terms)).astype(np.int32)
        self._run_blocks = blocks[run_starts].astype(np.int32)
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_offsets = lengths_to_offsets(
            np.bincount(terms[run_starts], minlength=n_terms)
        )

    def _score(
        self, blocks: np.ndarray, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple:
        """Return the rows in ``blocks`` that share a term with the query, with exact scores."""
        positions = np.full(self._n_blocks, -1)
        positions[blocks] = np.arange(len(blocks))
        positions = positions[self._run_blocks[runs]]
        runs, query_weights, positions = (
            values[positions >= 0] for values in (runs, query_weights, positions)
        )
        lengths = self._run_offsets[runs + 1] - self._run_offsets[runs]
        postings = expand_ranges(self._run_offsets[runs], lengths)
        local_rows = np.repeat(positions * BLOCK_ROWS, lengths) + self._seats[postings]
        scores = np.bincount(
            local_rows, np.repeat(query_weights, lengths) * self._weights[postings]
        )
        hits = np.flatnonzero(scores)
        return blocks[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS, scores[hits]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple:
        """Return the top ``k`` rows by positive inner product, along with their scores.

        Ties go to the lower row ID. Blocks are scored in descending order of upper bound, in
        batches of increasing size, until no remaining bound reaches the k-th best score.
        """
        run_counts = self._term_offsets[terms + 1] - self._term_offsets[terms]
        runs = expand_ranges(self._term_offsets[terms], run_counts)
        query_weights = np.repeat(weights, run_counts)
        bounds = np.bincount(
            self._run_blocks[runs], query_weights * self._run_maxima[runs]
        )
        pending = np.argsort(-bounds)[: np.count_nonzero(bounds)]

        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = _FIRST_WAVE_BLOCKS
        while len(pending):
            candidates = self._score(pending[:batch_size], runs, query_weights)
            rows, scores = map(np.concatenate, zip((rows, scores), candidates))
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            if len(rows) == k:
                pending = pending[bounds[pending] >= scores[-1]]
        return rows, scores
