"""Dataset change history across runs, and run lineage based on shared source files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.operators.components import connected_components
from exprlake.operators.vectors import filter_valid_facts
from exprlake.session import checkpoint
from exprlake.skew import (
    LookupTable,
    first_per_group,
    salted_join,
    adaptive_skew_join,
    with_offset_values,
    with_row_number,
)
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY


def _load_order() -> list[Column]:
    """Return the sort order by load time. On ties, the smallest run id counts as the latest."""
    return [F.asc("loaded_at"), F.desc("run_id")]


def expression_changes(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the cells added, removed or changed between consecutive runs of each dataset.

    Each fact joins to up to two comparisons: one with its run as the new side and one with it as
    the old side. A single aggregation then deduplicates facts and pairs old and new values.
    """
    ordered_runs = with_row_number(
        runs.select("dataset", "run_id", "loaded_at"), ["dataset"], _load_order()
    )
    run_pairs = with_offset_values(
        ordered_runs, ["dataset"], -1, previous_run_id=F.col("run_id")
    )
    run_pairs = run_pairs.where(F.isnotnull("previous_run_id"))
    run_pairs = checkpoint(run_pairs.select("dataset", "run_id", "previous_run_id"))

    comparison_runs = run_pairs.select(
        F.col("run_id").alias("new_run_id"),
        F.explode(F.array("run_id", "previous_run_id")).alias("run_id"),
    )
    is_new = F.col("run_id") == F.col("new_run_id")
    value = F.col("expression_value")
    changed_cells = (
        LookupTable(comparison_runs, RUN_KEY)
        .join(filter_valid_facts(facts), spread=["gene_id", "sample_id"])
        .groupBy("new_run_id", "gene_id", "sample_id")
        .agg(
            F.max(F.when(~is_new, value)).alias("old_value"),
            F.max(F.when(is_new, value)).alias("new_value"),
        )
        .where("NOT old_value <=> new_value")
        .withColumnRenamed("new_run_id", "run_id")
    )
    change_type = F.when(F.isnull("old_value"), "added").when(
        F.isnull("new_value"), "removed"
    )
    return salted_join(
        changed_cells, run_pairs, RUN_KEY, ["gene_id", "sample_id"]
    ).select(
        *run_pairs.columns,
        "gene_id",
        "sample_id",
        "old_value",
        "new_value",
        change_type.otherwise("changed").alias("change"),
    )


def sample_label_history(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each version of a sample's labels with its validity interval (SCD Type 2)."""
    key = ["dataset", "sample_id"]
    labels = F.struct("cell_type", "status")
    snapshots = first_per_group(
        samples.where(F.isnotnull("sample_id")).select(
            *SAMPLE_KEY, "cell_type", "status"
        ),
        SAMPLE_KEY,
        [F.asc_nulls_last("cell_type"), F.asc_nulls_last("status")],
    )
    snapshots = salted_join(
        snapshots, runs.select("run_id", "dataset", "loaded_at"), RUN_KEY, ["sample_id"]
    )
    snapshots = with_offset_values(
        with_row_number(snapshots, key, _load_order()), key, -1, before=labels
    )

    changes = snapshots.where(~labels.eqNullSafe(F.col("before")))
    versions = with_row_number(
        changes.drop("position", "group_size", "before"), key, _load_order()
    )
    return with_offset_values(versions, key, 1, valid_to=F.col("loaded_at")).select(
        *key,
        F.col("position").cast("int").alias("version"),
        "cell_type",
        "status",
        "run_id",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
    )


def lineage_families(runs: DataFrame) -> DataFrame:
    """Group runs that are transitively connected by shared matrices or sample sheets.

    Files are the graph's nodes and each run is an edge between its two files, which avoids
    generating all pairs of runs for a widely shared file.
    """
    matrix_node = F.concat(F.lit("matrix "), "counts_sha256")
    sheet_node = F.concat(F.lit("sheet "), "samples_sha256")
    components = connected_components(runs.select(matrix_node, sheet_node))

    node = F.coalesce(matrix_node, sheet_node, F.concat(F.lit("run "), "run_id"))
    run_components = adaptive_skew_join(
        runs.withColumn("node", node), components, ["node"], "left"
    )
    family = F.coalesce("component", "node").alias("family")
    members = checkpoint(
        run_components.select("run_id", "dataset", "loaded_at", family)
    )
    families = members.groupBy("family").agg(
        F.min(F.struct("loaded_at", "run_id"))["run_id"].alias("root_run_id"),
        F.count("*").alias("family_runs"),
        F.count_distinct("dataset").alias("family_datasets"),
    )
    return salted_join(members, families, ["family"], RUN_KEY).select(
        "run_id", *families.columns[1:]
    )


def catalog_entries(runs: DataFrame, genes: DataFrame) -> DataFrame:
    """Project the valid gene rows of known runs onto the gene catalog schema."""
    valid_genes = genes.where("gene_id IS NOT NULL AND gene_length > 0")
    return salted_join(
        valid_genes, runs.select("run_id", "loaded_at"), RUN_KEY, ["gene_id"]
    ).selectExpr(
        "gene_id",
        "gene_length",
        "run_id AS source_run_id",
        "loaded_at AS first_seen",
        "gene_length AS min_length",
        "gene_length AS max_length",
        "loaded_at AS source_loaded_at",
    )


def merge_catalog_entries(entries: DataFrame) -> DataFrame:
    """Merge entries per gene, keeping the latest length. Idempotent and order-independent."""
    precedence = F.struct(
        -F.unix_micros("source_loaded_at"), "source_run_id", -F.col("gene_length")
    )
    return entries.groupBy("gene_id").agg(
        F.min_by("gene_length", precedence).alias("gene_length"),
        F.min_by("source_run_id", precedence).alias("source_run_id"),
        F.min("first_seen").alias("first_seen"),
        F.min("min_length").alias("min_length"),
        F.max("max_length").alias("max_length"),
        F.max("source_loaded_at").alias("source_loaded_at"),
    )
