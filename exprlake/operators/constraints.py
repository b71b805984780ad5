"""Star schema constraint checks. Parquet enforces no constraints, so each queries for violations."""

from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import any_null, join_matching_names, pass_if
from exprlake.functions.numbers import coalesce_zero
from exprlake.packing import count_items
from exprlake.session import run_concurrently
from exprlake.skew import LookupTable, adaptive_skew_join, union_by_name
from exprlake.sources.tables import (
    CELL_KEY,
    GENE_KEY,
    RUN_KEY,
    SAMPLE_KEY,
    STAR_TABLES,
    Star,
)

PRIMARY_KEYS = dict(zip(STAR_TABLES, (RUN_KEY, GENE_KEY, SAMPLE_KEY, CELL_KEY)))
PARENT_TABLES = STAR_TABLES[:-1]
VIOLATIONS = ("null_rows", "duplicate_rows", "orphan_rows")


def not_null_violations(star: Star) -> DataFrame:
    """Return the key of every row that contains a null, with the names of its ``null_columns``."""

    def find_violations(table_name: str, table: DataFrame) -> DataFrame:
        null_columns = join_matching_names(
            {column: F.isnull(column) for column in table.columns}
        )
        return table.where(any_null(table.columns)).select(
            F.lit(table_name).alias("table_name"),
            *PRIMARY_KEYS[table_name],
            null_columns.alias("null_columns")
        )

    violations = union_by_name(*starmap(find_violations, star.by_name().items()))
    return violations.select("table_name", *CELL_KEY, "null_columns")


def _find_duplicate_keys(table: DataFrame, key: tuple[str, ...]) -> DataFrame:
    if key != CELL_KEY:
        counts = (
            table.where(~any_null(key))
            .groupBy(*key)
            .agg(F.count("*").alias("row_count"))
        )
        return counts.where("row_count > 1")
    samples = count_items(table, SAMPLE_KEY, "gene_id").where(F.array_max("copies") > 1)
    counts = F.inline(F.arrays_zip("gene_id", F.col("copies").alias("row_count")))
    return samples.select(*SAMPLE_KEY, counts).where("row_count > 1")


def primary_key_violations(star: Star) -> DataFrame:
    """Return every duplicate key and whether its rows are ``conflicting``, ignoring ``written_at``."""

    def find_violations(table_name: str) -> DataFrame:
        # Shuffle only the keys to find duplicates, then compare values for those few keys alone.
        table = star.by_name()[table_name].drop("written_at")
        key = PRIMARY_KEYS[table_name]
        duplicate_keys = LookupTable(_find_duplicate_keys(table, key), key)
        candidate_rows = LookupTable.of_keys(duplicate_keys.table).pick(table, *key)
        versions = duplicate_keys.join(candidate_rows).distinct()
        flagged_keys = versions.groupBy(*key, "row_count").agg(
            (F.count("*") > 1).alias("conflicting")
        )
        return flagged_keys.withColumn("table_name", F.lit(table_name))

    violations = union_by_name(
        *run_concurrently(star.facts.sparkSession, find_violations, STAR_TABLES)
    )
    return violations.select("table_name", *CELL_KEY, "row_count", "conflicting")


def _orphans(facts: DataFrame, parent: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return adaptive_skew_join(facts, parent.select(*key).distinct(), key, "left_anti")


def foreign_key_violations(star: Star) -> DataFrame:
    """Return one row per fact and ``parent_table`` that is missing the referenced run, gene or sample.

    Distinct keys are checked rather than individual facts. Only facts from runs with an orphan key
    are joined.
    """

    def find_orphan_keys(table_name: str) -> LookupTable:
        key = PRIMARY_KEYS[table_name]
        fact_keys = star.facts.select(*key, F.lit(True).alias(table_name))
        parent_keys = (
            star.by_name()[table_name]
            .select(*key, F.lit(False).alias(table_name))
            .dropna()
        )
        flagged_keys = (
            fact_keys.union(parent_keys)
            .groupBy(*key)
            .agg(F.min(table_name).alias(table_name))
        )
        return LookupTable(flagged_keys.where(F.col(table_name)), key)

    orphan_lookups = run_concurrently(
        star.facts.sparkSession, find_orphan_keys, PARENT_TABLES
    )
    affected_runs = union_by_name(
        *(lookup.table for lookup in orphan_lookups)
    ).selectExpr("run_id", "true AS is_suspect")
    facts = LookupTable(affected_runs.distinct(), RUN_KEY).join(
        star.facts, "left", CELL_KEY
    )
    facts = facts.where("is_suspect OR run_id IS NULL")
    for lookup in orphan_lookups:
        facts = lookup.join(
            facts, "left", CELL_KEY if lookup.keys == list(RUN_KEY) else ()
        )
    violation_cols = (
        F.when(F.col(name) | any_null(PRIMARY_KEYS[name]), name)
        for name in PARENT_TABLES
    )
    missing_parents = F.array_compact(F.array(*violation_cols))
    return facts.select(
        F.explode(missing_parents).alias("parent_table"),
        *CELL_KEY,
        "library_name",
        "expression_value"
    )


def _duplicate_row_count() -> Column:
    return F.col("repeated_parents") + F.col("keyed_facts") - F.col("distinct_keys")


def meets_constraints() -> Column:
    """Return whether a run's metrics show exactly one ``dim_run`` row and no violations."""
    max_violations = F.greatest(
        "null_rows", _duplicate_row_count(), "gene_orphans", "sample_orphans"
    )
    return (F.col("run_rows") == 1) & (max_violations == 0)


def violated_constraints() -> Column:
    """Return the violation types in a run's metrics as a comma-separated string."""
    orphan_count = F.expr("if(run_rows = 0, fact_rows, gene_orphans + sample_orphans)")
    counts = (F.col("null_rows"), _duplicate_row_count(), orphan_count)
    return join_matching_names(
        {name: count > 0 for name, count in zip(VIOLATIONS, counts)}
    )


def check_load_constraints(star: Star, metrics: DataFrame) -> DataFrame:
    """Return each run's violating row count per constraint type, and whether it may be loaded."""
    # Avoid double-counting facts missing both parents, possible only in the few runs with both orphan types.
    ambiguous_runs = star.only(
        metrics.where("least(run_rows, gene_orphans, sample_orphans) > 0")
    )
    missing_both = _orphans(
        _orphans(ambiguous_runs.facts, ambiguous_runs.samples, SAMPLE_KEY),
        ambiguous_runs.genes,
        GENE_KEY,
    )
    metrics = metrics.join(missing_both.groupBy("run_id").count(), "run_id", "left")
    orphan_count = (
        F.col("gene_orphans") + F.col("sample_orphans") - coalesce_zero("count")
    )
    return metrics.select(
        "run_id",
        pass_if(meets_constraints()).alias("status"),
        "null_rows",
        _duplicate_row_count().alias("duplicate_rows"),
        F.when(F.col("run_rows") == 0, F.col("fact_rows"))
        .otherwise(orphan_count)
        .alias("orphan_rows"),
    )


def find_missing_cells(
    genes: DataFrame, samples: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the (gene, sample) pairs of each run that have no fact row.

    Each sample's genes are subtracted from its run's genes, so only missing pairs become rows. Both
    sets hold distinct gene ids, so genome size bounds them regardless of samples or duplicates.
    """
    expected_genes = genes.groupBy("run_id").agg(
        F.collect_set("gene_id").alias("expected")
    )
    observed_genes = facts.groupBy(*SAMPLE_KEY).agg(
        F.collect_set("gene_id").alias("seen")
    )
    sample_keys = samples.where(F.isnotnull("sample_id")).select(*SAMPLE_KEY).distinct()
    joined = adaptive_skew_join(
        sample_keys.join(observed_genes, list(SAMPLE_KEY), "left"),
        expected_genes,
        RUN_KEY,
    )
    missing_genes = F.coalesce(F.array_except("expected", "seen"), "expected")
    return joined.select(
        "run_id", F.explode(missing_genes).alias("gene_id"), "sample_id"
    )
