"""Tables that accumulate across runs: the gene catalog, label history and the audit dataset."""

from pyspark.sql import DataFrame, SparkSession

from exprlake.operators.history import (
    catalog_entries,
    merge_catalog_entries,
    sample_label_history,
)
from exprlake.session import checkpoint
from exprlake.sinks.table_set import TableSpec, TableSet
from exprlake.skew import LookupTable, union_by_name
from exprlake.sources.documents import SUMMARY_KEY, scan_summaries

GENE_CATALOG_TABLES = {
    "genes": TableSpec(
        "gene_id long, gene_length long, source_run_id string, first_seen timestamp, "
        "min_length long, max_length long, source_loaded_at timestamp",
        ("gene_id",),
    )
}

LABEL_HISTORY_TABLES = {
    "datasets": TableSpec("dataset string", ("dataset",)),
    "versions": TableSpec(
        "dataset string, sample_id string, version int, cell_type string, status string, "
        "run_id string, valid_from timestamp, valid_to timestamp",
        ("dataset",),
        "datasets",
    ),
}

AUDIT_TABLES = {
    "documents": TableSpec(
        "accepted boolean, check_count long, expression_rows long, failed_count long, genes long, "
        "reported_at timestamp, run_id string, samples long, saved_at timestamp, stage string, "
        "status string",
        format="json",
    ),
    "quarantine": TableSpec(
        "accepted boolean, body string, run_id string, saved_at timestamp, stage string",
        format="json",
    ),
}


def merge_gene_catalog(runs: DataFrame, genes: DataFrame, folder: str) -> None:
    """Upsert the runs' genes into the stored gene catalog."""
    catalog = TableSet(runs.sparkSession, folder, GENE_CATALOG_TABLES)
    updates = LookupTable(
        merge_catalog_entries(catalog_entries(runs, genes)), ["gene_id"]
    )
    existing_genes = catalog.read("genes", among=updates)
    catalog.publish(
        genes=merge_catalog_entries(updates.table.unionByName(existing_genes))
    )


def read_gene_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per gene. ``min_length`` and ``max_length`` differ when runs disagree."""
    return (
        TableSet(spark, folder, GENE_CATALOG_TABLES)
        .read("genes")
        .drop("source_loaded_at")
    )


def write_label_history(runs: DataFrame, samples: DataFrame, folder: str) -> DataFrame:
    """Rebuild the stored label history of the given datasets from all their runs, and return it."""
    history = TableSet(runs.sparkSession, folder, LABEL_HISTORY_TABLES)
    datasets = runs.select("dataset").distinct()
    versions = sample_label_history(runs, samples)
    return history.publish(datasets=datasets, versions=versions).read("versions")


def load_audit_documents(stage_results: DataFrame, folder: str) -> DataFrame:
    """Append new stage summaries to the audit dataset and quarantine the malformed ones.

    Returns all stored documents, both accepted and quarantined.
    """
    audit_tables = TableSet(stage_results.sparkSession, folder, AUDIT_TABLES)
    existing_docs = union_by_name(*audit_tables.read_together(*AUDIT_TABLES))
    new_docs = stage_results.distinct().join(
        existing_docs, list(SUMMARY_KEY), "left_anti"
    )
    new_docs = checkpoint(scan_summaries(new_docs))
    if not new_docs.isEmpty():
        audit_tables.publish(
            documents=new_docs.where("accepted"),
            quarantine=new_docs.where("NOT accepted"),
        )
    return (
        union_by_name(*audit_tables.read_together(*AUDIT_TABLES))
        .select(*new_docs.columns)
        .drop("body")
    )
