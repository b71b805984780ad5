"""Combine all datasets into one compendium, corrected for run and flowcell batch effects.

Each gene's log CPM is modelled as group + run + flowcell nested in run. The three terms are fitted
jointly by least squares, with a ridge penalty on the two batch terms only, so differences that
biology can explain are preserved. Given the group levels, the batch terms are two grouped averages.
The levels themselves are solved by conjugate gradients, using only grouped sums.

Genes are independent, so they are partitioned once and the solver iterations need no shuffle.
A task holds about ``MAX_CELLS_PER_TASK`` cells, or four values per sample for a gene that has more.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.arrays import owners
from exprlake.functions.numbers import coalesce_zero
from exprlake.operators.sample_labels import is_known, sample_flowcells, sample_groups
from exprlake.operators.summaries import latest_runs
from exprlake.operators.vectors import cells, labelled_vectors, with_gene_entries
from exprlake.packing import pack, pack_table, unpack_table
from exprlake.session import write_with_metrics, default_task_count, write_through
from exprlake.skew import LookupTable
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY

MAX_CELLS_PER_TASK = 500_000

_BATCH_KEYS = ("run_key", "flowcell_key")
_EFFECT_COLUMNS = ("gene_id", "run_effect", "flowcell_effect")
_EFFECT_ARRAYS_SCHEMA = (
    "gene_id array<long>, run_effect array<double>, flowcell_effect array<double>"
)

# Unlabelled samples form one heterogeneous group, so they are weaker evidence of a batch effect.
_UNLABELLED_WEIGHT = 0.1


class _Penalties(NamedTuple):
    run: float
    flowcell: float


def _factorize_nested_keys(
    outer_codes: np.ndarray, keys: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (outer code, key) pairs. Return each row's code and one row index per code."""
    encoded_keys = pc.dictionary_encode(keys.combine_chunks(), null_encoding="encode")
    pairs = pc.dictionary_encode(
        outer_codes * len(encoded_keys.dictionary) + np.asarray(encoded_keys.indices)
    )
    codes = np.asarray(pairs.indices).astype(int)
    row_indices = np.empty(len(pairs.dictionary), int)
    row_indices[codes] = np.arange(len(codes))
    return codes, row_indices


class _Design:
    """Sparse design matrix: the ``weight`` per (``level``, ``batch``), and each batch's ``run``."""

    def __init__(
        self,
        level: np.ndarray,
        batch: np.ndarray,
        weight: np.ndarray,
        run: np.ndarray,
        penalties: _Penalties,
    ):
        self.level = level
        self.batch = batch
        self.weight = weight
        self.run = run
        batch_weight = np.bincount(batch, weight)
        self.damped_weight = batch_weight + penalties.flowcell
        self.share = penalties.flowcell / self.damped_weight
        self.run_weight = np.bincount(run, self.share * batch_weight) + penalties.run

    def effects(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit each batch's run and flowcell effects to the weighted ``residuals``."""
        batch_sums = np.bincount(self.batch, residuals)
        run_effect = (np.bincount(self.run, self.share * batch_sums) / self.run_weight)[
            self.run
        ]
        return (
            run_effect,
            batch_sums / self.damped_weight - (1 - self.share) * run_effect,
        )

    def unexplained(self, residuals: np.ndarray) -> np.ndarray:
        """Sum ``residuals`` per group level after subtracting the fitted batch effects."""
        return np.bincount(
            self.level,
            residuals - self.weight * sum(self.effects(residuals))[self.batch],
        )


def _solve_group_levels(
    design: _Design, weighted_sums: np.ndarray, gene: np.ndarray, tolerance: float
) -> np.ndarray:
    """Solve for the group levels by preconditioned conjugate gradients.

    Each ``gene`` converges once the mean residual of all its groups is within ``tolerance``.
    """
    level_weight = np.bincount(design.level, design.weight)
    residual = design.unexplained(weighted_sums)
    levels = np.zeros(len(level_weight))
    direction = residual / level_weight
    sq_norm = np.bincount(gene, residual * direction)
    while (
        is_active := np.bincount(gene, np.abs(residual) / level_weight > tolerance) > 0
    ).any():
        matvec = design.unexplained(design.weight * direction[design.level])
        curvature = np.bincount(gene, direction * matvec)
        step_size = (sq_norm / np.where(is_active, curvature, np.inf))[gene]
        levels = levels + step_size * direction
        residual = residual - step_size * matvec
        prev_sq_norm = sq_norm
        sq_norm = np.bincount(gene, residual * residual / level_weight)
        direction = (
            residual / level_weight
            + (sq_norm / np.where(is_active, prev_sq_norm, np.inf))[gene] * direction
        )
    return levels


def _fit_gene_batch_effects(
    packed: pa.Table, penalties: _Penalties, tolerance: float
) -> pa.Table:
    """Fit the batch effects for a subset of genes. ``packed`` must hold all of their cells."""
    rows = unpack_table(packed, [*_BATCH_KEYS, "group_key", "log_cpm"])
    gene_ids, gene = np.unique(np.asarray(packed["gene_id"]), return_inverse=True)
    gene = gene[owners(packed["log_cpm"])]
    level, level_rows = _factorize_nested_keys(gene, rows["group_key"])
    run, _ = _factorize_nested_keys(gene, rows["run_key"])
    batch, batch_rows = _factorize_nested_keys(run, rows["flowcell_key"])
    stratum, stratum_rows = _factorize_nested_keys(batch, rows["group_key"])

    weight = np.where(np.asarray(rows["group_key"].is_valid()), 1.0, _UNLABELLED_WEIGHT)
    weighted_sums = np.bincount(stratum, weight * np.asarray(rows["log_cpm"]))
    weight = np.bincount(stratum, weight)
    design = _Design(
        level[stratum_rows], batch[stratum_rows], weight, run[batch_rows], penalties
    )
    levels = _solve_group_levels(design, weighted_sums, gene[level_rows], tolerance)
    effects = design.effects(weighted_sums - weight * levels[design.level])
    key_columns = rows.select(_BATCH_KEYS).take(batch_rows).columns
    return pa.table(
        [*key_columns, gene_ids[gene[batch_rows]], *effects],
        names=[*_BATCH_KEYS, *_EFFECT_COLUMNS],
    )


def _estimate_batch_effects(
    vectors: DataFrame, num_buckets: int, penalties: _Penalties, tolerance: float
) -> DataFrame:
    """Return one row per batch, with its per-gene effects in ``entries``.

    Rows are hashed into ``num_buckets`` buckets, by gene for the fit and then by batch.
    """

    def fit_bucket(packed: pa.Table) -> pa.Table:
        effects = _fit_gene_batch_effects(packed, penalties, tolerance)
        bucket = (
            np.asarray(effects["run_key"]) ^ np.asarray(effects["flowcell_key"])
        ) % num_buckets
        return pack_table(effects.append_column("part", pa.array(bucket)), ["part"])

    def repack_by_batch(packed: pa.Table) -> pa.Table:
        return pack_table(
            unpack_table(packed, [*_BATCH_KEYS, *_EFFECT_COLUMNS]).sort_by("gene_id"),
            _BATCH_KEYS,
        )

    num_partitions = max(
        num_buckets // 4, min(num_buckets, default_task_count(vectors.sparkSession))
    )
    cells_df = cells(vectors).select("gene_id", *_BATCH_KEYS, "group_key", "log_cpm")
    key_arrays_schema = "run_key array<long>, flowcell_key array<long>"
    return (
        pack(cells_df, ["gene_id"])
        .withColumn("part", F.pmod(F.xxhash64("gene_id"), num_buckets))
        .repartition(num_partitions, "part")
        .groupBy("part")
        .applyInArrow(
            fit_bucket, f"part long, {key_arrays_schema}, {_EFFECT_ARRAYS_SCHEMA}"
        )
        .groupBy("part")
        .applyInArrow(
            repack_by_batch, f"run_key long, flowcell_key long, {_EFFECT_ARRAYS_SCHEMA}"
        )
        .select(*_BATCH_KEYS, F.arrays_zip(*_EFFECT_COLUMNS).alias("entries"))
    )


def remove_batch_effects(
    runs: DataFrame,
    samples: DataFrame,
    facts: DataFrame,
    run_penalty: float = 0.1,
    flowcell_penalty: float = 2.0,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Return every cell of the given ``runs`` with its batch effects and ``corrected_log_cpm``.

    ``is_current`` flags each dataset's latest run. Each ridge penalty is the sample count at which
    an effect is shrunk by half, and must be positive.
    """
    if min(run_penalty, flowcell_penalty, tolerance) <= 0:
        raise ValueError("The penalties and the tolerance must be positive.")
    penalties = _Penalties(run_penalty, flowcell_penalty)
    latest = latest_runs(runs).select("run_id", F.lit(1).alias("latest"))
    is_current = (coalesce_zero("latest") > 0).alias("is_current")
    run_lookup = runs.join(latest, "run_id", "left").select(
        "run_id", "dataset", is_current
    )
    run_lookup = LookupTable(run_lookup, RUN_KEY)
    groups = sample_groups(samples.where(is_known("cell_type") & is_known("status")))
    labels = run_lookup.join(sample_flowcells(facts), spread=["sample_id"])
    labels = labels.join(groups, list(SAMPLE_KEY), "left").withColumns(
        {
            "run_key": F.xxhash64("run_id"),
            "flowcell_key": F.xxhash64("flowcell"),
            "group_key": F.when(F.isnotnull("group_name"), F.xxhash64("group_name")),
        }
    )
    cell_count = F.sum(F.size("genes"))
    vectors, metrics = write_with_metrics(
        write_through, labelled_vectors(facts, labels), size=cell_count
    )

    num_buckets = math.ceil((metrics["size"] or 1) / MAX_CELLS_PER_TASK)
    effects = _estimate_batch_effects(vectors, num_buckets, penalties, tolerance)
    with_effects = with_gene_entries(vectors, effects, _BATCH_KEYS)
    return cells(with_effects, "run_effect", "flowcell_effect").selectExpr(
        "dataset",
        *SAMPLE_KEY,
        "is_current",
        "gene_id",
        "group_name",
        "flowcell",
        "log_cpm",
        "run_effect",
        "flowcell_effect",
        "log_cpm - run_effect - flowcell_effect AS corrected_log_cpm",
    )
