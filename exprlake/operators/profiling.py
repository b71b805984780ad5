"""Low-cost profiling of a very large fact table using sketches and random sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import any_null
from exprlake.functions.numbers import coalesce_zero
from exprlake.functions.times import utc_period_start
from exprlake.operators.vectors import sample_vectors
from exprlake.session import checkpoint
from exprlake.skew import union_by_name, top_n_per_group
from exprlake.sources.tables import CELL_KEY, RUN_KEY, SAMPLE_KEY

# 2^16 registers give a standard error of 0.4%.
_HLL_PRECISION = 16
_DISTINCT_KEYS = {
    "runs": RUN_KEY,
    "genes": ("gene_id",),
    "samples": SAMPLE_KEY,
    "fact_keys": CELL_KEY,
}
_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def warehouse_profile(facts: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct key counts per UTC month, plus a total row.

    The total row has a null month. It merges the monthly HyperLogLog sketches, so facts are
    scanned only once.
    """
    sketches = (
        F.hll_sketch_agg(
            F.when(~any_null(key), F.xxhash64(*key)), _HLL_PRECISION
        ).alias(name)
        for name, key in _DISTINCT_KEYS.items()
    )
    month = utc_period_start("written_at", "month").alias("month_start")
    monthly = facts.groupBy(month).agg(F.count("*").alias("fact_rows"), *sketches)
    overall = monthly.agg(
        coalesce_zero(F.sum("fact_rows")).alias("fact_rows"),
        *(F.hll_union_agg(name, True).alias(name) for name in _DISTINCT_KEYS),
    )
    estimates = {name: F.hll_sketch_estimate(name) for name in _DISTINCT_KEYS}
    return union_by_name(monthly, overall).withColumns(estimates)


def count_quantiles(facts: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Return min, max and approximate count quantiles per gene, and overall (null ``gene_id``)."""
    value = F.col("expression_value")
    aggregations = (
        F.count("*").alias("observations"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.percentile_approx(
            value, list(_QUANTILES.values()), round(1 / rank_error)
        ).alias("at"),
    )
    counts = facts.where(F.isnotnull("gene_id") & (value >= 0))
    stats = union_by_name(
        counts.groupBy("gene_id").agg(*aggregations), counts.agg(*aggregations)
    )
    quantiles = {name: F.get("at", index) for index, name in enumerate(_QUANTILES)}
    return stats.withColumns(quantiles).drop("at")


def spot_check_sample(facts: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of each run's cells, by lowest key hash (bottom-k)."""
    hashed_cells_sql = f"""zip_with(genes, reads, (gene_id, expression_value) -> struct(
        xxhash64({seed:d}, run_id, sample_id, gene_id) AS draw, gene_id, expression_value))"""
    candidates = sample_vectors(facts).selectExpr(
        *SAMPLE_KEY,
        "size(genes) AS cells",
        f"slice(sort_array({hashed_cells_sql}), 1, {size:d}) AS lowest",
    )
    candidates = checkpoint(candidates)
    sampled = top_n_per_group(
        candidates.select(*SAMPLE_KEY, F.inline("lowest")),
        RUN_KEY,
        ["draw", *CELL_KEY],
        size,
    )
    cell_counts = candidates.groupBy("run_id").agg(F.sum("cells").alias("run_cells"))
    return sampled.join(cell_counts, "run_id").select(
        *CELL_KEY, "expression_value", "run_cells"
    )
