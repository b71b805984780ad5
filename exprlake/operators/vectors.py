"""Cleaned, deduplicated facts as one row of arrays per sample: the input to every analysis.

A *cell* is the maximum non-negative count reported for a run, gene and sample. The samples per run
and the duplicate facts per key are unbounded, but a sample has one cell per gene, which is bounded
by the genome. Arrays and windows therefore span genes, never the samples of a run.

Shuffling vectors costs a fifth as much as shuffling one row per cell because ids are not repeated,
and per-sample computations need no further shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import any_null
from exprlake.functions.numbers import array_sum, coalesce_zero
from exprlake.packing import collect_arrays, merge_packs, pack
from exprlake.session import checkpoint, write_with_metrics, write_through
from exprlake.skew import LookupTable, sum_by_key, adaptive_skew_join
from exprlake.sources.tables import CELL_KEY, RUN_KEY, SAMPLE_KEY

PER_MILLION = 1e6

# Round statistics to this many decimals before ranking, so floating-point error cannot break ties.
TIE_DECIMALS = 9

FACTS_PER_BLOCK = 250_000

# Fixed per-sample overhead, measured in facts, so that very small samples also fill up a block.
_SAMPLE_COST = 50


def filter_valid_facts(facts: DataFrame) -> DataFrame:
    """Select the key and count of facts with no null key columns and a non-negative count."""
    is_valid = ~any_null(CELL_KEY) & (F.col("expression_value") >= 0)
    return facts.where(is_valid).select(*CELL_KEY, "expression_value")


def _collect_vectors(valid_facts: DataFrame) -> DataFrame:
    merged = merge_packs(
        pack(valid_facts, SAMPLE_KEY),
        SAMPLE_KEY,
        "gene_id",
        expression_value="descending",
    )
    has_reads = "array_max(expression_value) > 0 AS has_reads"
    vectors = merged.selectExpr(
        *SAMPLE_KEY, has_reads, "gene_id AS genes", "expression_value AS reads"
    )
    return vectors.withColumn("total", array_sum("reads"))


def sample_vectors(facts: DataFrame) -> DataFrame:
    """Return one row per sample with ascending ``genes``, their ``reads``, ``total`` and ``has_reads``.

    Facts are counted first, and samples with too many to collect are deduplicated by key up front.
    The samples of a large run are hashed into blocks of bounded size, numbered from 1 in ``block``.
    Smaller runs are not split and use block 0.
    """
    valid_facts = filter_valid_facts(facts)
    is_oversized = F.col("count") > FACTS_PER_BLOCK
    large_runs = LookupTable(
        facts.groupBy("run_id").count().where(is_oversized), RUN_KEY
    )
    if large_runs.is_empty:
        return _collect_vectors(valid_facts).withColumn("block", F.lit(0))

    sample_sizes = facts.where(large_runs.scan_filter()).groupBy(*SAMPLE_KEY).count()
    sample_sizes = checkpoint(large_runs.pick(sample_sizes, "sample_id"))
    skewed_samples = LookupTable(sample_sizes.where(is_oversized), SAMPLE_KEY)
    max_value = F.max("expression_value").alias("expression_value")
    deduplicated = skewed_samples.pick(valid_facts).groupBy(*CELL_KEY).agg(max_value)
    vectors = _collect_vectors(
        skewed_samples.join(valid_facts, "left_anti").unionByName(deduplicated)
    )

    num_blocks = F.ceil(F.sum(F.col("count") + _SAMPLE_COST) / FACTS_PER_BLOCK).alias(
        "blocks"
    )
    block_counts = LookupTable(sample_sizes.groupBy("run_id").agg(num_blocks), RUN_KEY)
    block = coalesce_zero(F.pmod(F.xxhash64("sample_id"), "blocks") + 1)
    return (
        block_counts.join(vectors, "left", ["sample_id"])
        .withColumn("block", block)
        .drop("blocks")
    )


def repartition_by_block(vectors: DataFrame) -> DataFrame:
    """Co-locate each block's samples, so per-gene sums are partially aggregated before the shuffle."""
    return vectors.repartition("run_id", "block")


def labelled_vectors(facts: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Return the vectors of samples with reads, inner-joined to ``labels`` if given."""
    vectors = sample_vectors(facts).where("has_reads")
    return (
        vectors
        if labels is None
        else vectors.join(labels.hint("shuffle_hash"), list(SAMPLE_KEY))
    )


def partitioned_labelled_vectors(
    facts: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return :func:`labelled_vectors` repartitioned by run and block."""
    return repartition_by_block(labelled_vectors(facts, labels))


def apply_per_run(
    vectors: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to all vectors. Its groups and windows must not span runs.

    An unsplit run goes to a single partition, so its cells need no shuffle. The partition count is
    based on the number of cells, which the compressed size of the vectors predicts poorly.
    """
    is_unsplit = F.col("block") == 0
    num_cells = F.size("genes")
    cell_counts = {
        "whole": F.sum(F.when(is_unsplit, num_cells)),
        "split": F.sum(F.when(~is_unsplit, num_cells)),
    }
    vectors, cell_counts = write_with_metrics(write_through, vectors, **cell_counts)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_partitions = {
        name: max(parallelism, (count or 0) // FACTS_PER_BLOCK)
        for name, count in cell_counts.items()
    }
    unsplit_result = transform(
        vectors.where(is_unsplit).repartition(num_partitions["whole"], "run_id")
    )
    if not cell_counts["split"]:
        return unsplit_result
    split_vectors = vectors.where(~is_unsplit).repartition(
        num_partitions["split"], "run_id", "block"
    )
    return unsplit_result.unionByName(transform(split_vectors))


def library_size() -> Column:
    """Return a vector's ``total`` as an exact integer, or null on 64-bit overflow."""
    return F.expr("aggregate(reads, 0L, (total, value) -> try_add(total, value))")


def content_digest() -> Column:
    """Return a SHA-256 digest that matches only for vectors with identical cells."""
    return F.sha2(F.concat("genes", "reads").cast("string"), 256)


def log_cpm(reads: Column, total: Column) -> Column:
    """Compute log2(1 + counts per million)."""
    return F.log2(1 + F.try_divide(PER_MILLION * reads, total))


def cells(vectors: DataFrame, *extra_arrays: str) -> DataFrame:
    """Explode to one row per cell with ``gene_id``, ``reads``, ``log_cpm`` and any ``extra_arrays``."""
    scalar_columns = (
        name for name, dtype in vectors.dtypes if not dtype.startswith("array")
    )
    zipped = F.arrays_zip(F.col("genes").alias("gene_id"), "reads", *extra_arrays)
    exploded_df = vectors.select(*scalar_columns, F.inline(zipped))
    return exploded_df.withColumn("log_cpm", log_cpm(F.col("reads"), F.col("total")))


def with_run_values(
    vectors: DataFrame, run_values: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Left-join one wide row per run, replicating it per block so a run's blocks stay distributed."""
    block_values = adaptive_skew_join(
        vectors.select(*keys, "block").distinct(), run_values, keys
    )
    return vectors.join(block_values.hint("merge"), [*keys, "block"], "left")


def with_gene_values(
    vectors: DataFrame, gene_values: DataFrame, keys: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Join ``gene_values`` on ``keys`` and ``gene_id``, adding its columns as arrays aligned with ``genes``.

    Elements are null for genes missing from ``gene_values``. ``vectors`` is read twice.
    """
    value_columns = [
        name for name in gene_values.columns if name not in (*keys, "gene_id")
    ]
    entries = collect_arrays(
        gene_values.select(*keys, "gene_id", *value_columns), keys, "entries"
    )
    return with_gene_entries(vectors, entries, keys)


def with_gene_entries(
    vectors: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`with_gene_values`, given one row per key with ``entries`` ascending by ``gene_id``."""
    fields = entries.schema["entries"].dataType.elementType.names
    value_columns = [name for name in fields if name != "gene_id"]
    joined = with_run_values(vectors, entries, keys)
    # Nearly all samples have exactly the same genes as their run, so they can skip the merge.
    merge_expr = """sort_array(array_compact(map_values(map_zip_with(
        map_from_arrays(genes, genes), coalesce(map_from_arrays(entries.gene_id, entries), map()),
        (gene, own, entry) -> if(own IS NULL, NULL, struct(gene, entry)))))).entry"""
    aligned = joined.withColumn(
        "entries", F.expr(f"if(genes = entries.gene_id, entries, {merge_expr})")
    )
    return aligned.select(
        *vectors.columns, *(f"entries.{name}" for name in value_columns)
    )


def run_genes(vectors: DataFrame) -> DataFrame:
    """Return the distinct genes that have at least one cell in each run."""
    gene_lists = vectors.select("run_id", "genes").distinct()
    return gene_lists.select("run_id", F.explode("genes").alias("gene_id")).distinct()


def run_shapes(vectors: DataFrame) -> DataFrame:
    """Return each run's ``gene_count`` and ``sample_count``, used to size its tasks."""
    genes = run_genes(vectors).selectExpr("run_id", "1 AS gene_count")
    return sum_by_key(RUN_KEY, genes, vectors.selectExpr("run_id", "1 AS sample_count"))
