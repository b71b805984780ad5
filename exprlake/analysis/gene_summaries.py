"""Per-gene summaries within runs, within groups and across datasets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exprlake.operators.sample_labels import sample_cell_types, sample_groups
from exprlake.operators.summaries import latest_runs
from exprlake.operators.vectors import (
    TIE_DECIMALS,
    repartition_by_block,
    cells,
    labelled_vectors,
    sample_vectors,
    partitioned_labelled_vectors,
    apply_per_run,
)
from exprlake.skew import LookupTable, salted_join, top_n_per_group
from exprlake.sources.tables import GENE_KEY, RUN_KEY, SAMPLE_KEY


def flag_expressed_genes(
    facts: DataFrame, samples: DataFrame, min_count: int = 10
) -> DataFrame:
    """Set ``keep`` for genes with at least ``min_count`` reads in enough samples.

    The required number of samples is the size of the run's smallest group.
    """
    group_members = samples.select(*SAMPLE_KEY, "group_name").dropna().distinct()
    group_sizes = group_members.groupBy("run_id", "group_name").count()
    min_group_sizes = group_sizes.groupBy("run_id").agg(
        F.min("count").alias("required_samples")
    )
    counts = cells(repartition_by_block(sample_vectors(facts)))
    gene_stats = counts.groupBy(*GENE_KEY).agg(
        F.count("*").alias("samples"),
        F.try_sum("reads").alias("total_count"),
        F.count_if(F.col("reads") >= min_count).alias("expressed_samples"),
    )
    return (
        salted_join(gene_stats, min_group_sizes, RUN_KEY, ["gene_id"], "left")
        .fillna({"required_samples": 1})
        .withColumn("keep", F.col("expressed_samples") >= F.col("required_samples"))
    )


def _compute_group_statistics(vectors: DataFrame) -> DataFrame:
    return (
        cells(vectors)
        .groupBy("run_id", "group_name", "gene_id")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("reads") > 0).alias("detected_samples"),
            F.avg("reads").alias("mean_count"),
            F.avg("log_cpm").alias("mean_log_cpm"),
            F.stddev_samp("log_cpm").alias("sd_log_cpm"),
        )
    )


def summarise_groups(facts: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute detection counts, mean count, and log CPM mean and SD per run, group and gene."""
    return apply_per_run(
        labelled_vectors(facts, sample_groups(samples)), _compute_group_statistics
    )


def most_variable_genes(facts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the top ``limit`` genes in each run by log CPM variance across samples."""
    counts = cells(partitioned_labelled_vectors(facts))
    gene_stats = counts.groupBy(*GENE_KEY).agg(
        F.count("*").alias("samples"),
        F.avg("log_cpm").alias("mean_log_cpm"),
        F.var_samp("log_cpm").alias("variance"),
    )
    variable_genes = gene_stats.withColumn(
        "score", F.round("variance", TIE_DECIMALS)
    ).where("score > 0")
    ranked = top_n_per_group(
        variable_genes, RUN_KEY, [F.desc("score"), "gene_id"], limit
    )
    return ranked.select("run_id", "rank", *gene_stats.columns[1:])


def cell_type_atlas(runs: DataFrame, samples: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate expression by gene and cell type over the latest run of every dataset.

    ``marker_score`` is the cell type's mean log CPM minus the highest mean of any other cell type.
    """
    current_runs = LookupTable(latest_runs(runs).select("run_id", "dataset"), RUN_KEY)
    labels = current_runs.join(sample_cell_types(samples), spread=["sample_id"])
    labelled_cells = cells(
        partitioned_labelled_vectors(current_runs.pick(facts, "sample_id"), labels)
    )
    atlas = labelled_cells.groupBy("gene_id", "cell_type").agg(
        F.count("*").alias("samples"),
        F.count_distinct("dataset").alias("datasets"),
        F.avg((F.col("reads") > 0).cast("int")).alias("detection_rate"),
        F.avg("log_cpm").alias("mean_log_cpm"),
    )
    gene_window = Window.partitionBy("gene_id").orderBy(
        F.desc("mean_log_cpm"), "cell_type"
    )
    max_other_mean = F.coalesce(
        F.max("mean_log_cpm").over(
            gene_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lead("mean_log_cpm").over(gene_window),
    )
    return atlas.withColumn("marker_score", F.col("mean_log_cpm") - max_other_mean)
