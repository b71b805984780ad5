"""Locality-sensitive hashing with 2-stable projections (Datar et al., SoCG 2004) and multi-probe
bucket ordering (Lv et al., VLDB 2007)."""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_PROBE_OFFSETS = np.array([-1, 0, 1])


class ProbeSequence(NamedTuple):
    """Buckets in descending order of hit probability, with cumulative ``success`` probabilities."""

    tables: np.ndarray
    buckets: np.ndarray
    success: np.ndarray


@dataclass(frozen=True)
class HashFamily:
    """An LSH family with several random projections per table, quantized into slots of ``width``.

    A bucket id is a random linear combination of its slot indices, so the id of an adjacent bucket
    can be computed with a single addition.
    """

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    width: float

    @classmethod
    def draw(
        cls,
        dimensions: int,
        num_tables: int,
        num_functions: int,
        width: float,
        seed: int,
    ) -> Self:
        """Generate a random hash family, deterministic for the given arguments."""
        rng = np.random.default_rng(seed)
        shape = (num_tables, num_functions)
        directions = rng.standard_normal((*shape, dimensions))
        return cls(
            directions, rng.random(shape), rng.integers(1 << 62, size=shape), width
        )

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each projection's slot index and its fractional offset (0 to 1) in that slot."""
        projections = (
            np.tensordot(vectors, self.directions, (-1, -1)) / self.width + self.shifts
        )
        slots, offsets = np.divmod(
            np.nan_to_num(projections).clip(-(2.0**62), 2.0**62), 1
        )
        return slots.astype(np.int64), offsets

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return (self._slots(vectors)[0] * self.factors).sum(axis=-1)

    def probes(self, vector: np.ndarray, radius: float, limit: int) -> ProbeSequence:
        """Return the ``limit`` buckets per table likeliest to hold a point at distance ``radius``.

        Along each projection, such a point's offset from the query is normally distributed and
        independent of the other projections. The probabilities therefore multiply, so keeping the
        top ``limit`` combinations after each projection yields the overall top ``limit``.
        """
        slots, offsets = self._slots(vector)
        erf_scale = max(radius / self.width, 1e-9) * math.sqrt(2)
        boundaries = (np.arange(-1, 3) - offsets[..., None]) / erf_scale
        step_probs = np.diff(np.vectorize(math.erf)(boundaries)) / 2

        num_tables, num_functions = self.factors.shape
        probs, buckets = np.ones((num_tables, 1)), (slots * self.factors).sum(
            axis=1, keepdims=True
        )
        for func_idx in range(num_functions):
            deltas = self.factors[:, func_idx, None] * _PROBE_OFFSETS
            probs = (probs[:, :, None] * step_probs[:, None, func_idx]).reshape(
                num_tables, -1
            )
            buckets = (buckets[:, :, None] + deltas[:, None]).reshape(num_tables, -1)
            top_idx = np.argsort(-probs, axis=1)[:, :limit]
            probs, buckets = (
                np.take_along_axis(x, top_idx, axis=1) for x in (probs, buckets)
            )

        table, rank = np.divmod(
            np.argsort(-probs, axis=None, kind="stable"), probs.shape[1]
        )
        cum_probs = np.cumsum(
            (table == np.arange(num_tables)[:, None]) * probs[table, rank], axis=1
        )
        return ProbeSequence(
            table, buckets[table, rank], 1 - np.prod(1 - cum_probs, axis=0)
        )
