"""Quality control metrics for detecting failed, duplicate and confounded samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.numbers import array_sum, sorted_median
from exprlake.operators.sample_labels import sample_flowcells, sample_groups
from exprlake.operators.vectors import content_digest, library_size, sample_vectors
from exprlake.session import checkpoint
from exprlake.skew import exact_median, salted_join, adaptive_skew_join
from exprlake.sources.tables import RUN_KEY, SAMPLE_KEY


def compute_library_metrics(facts: DataFrame) -> DataFrame:
    """Compute each sample's depth, detected genes, median count and top-ten-gene read share."""
    sorted_reads_df = sample_vectors(facts).withColumn(
        "reads", F.sort_array("reads", asc=False)
    )
    metrics_df = sorted_reads_df.select(
        *SAMPLE_KEY,
        F.size("reads").cast("long").alias("genes"),
        F.size(F.array_remove("reads", 0)).cast("long").alias("detected_genes"),
        library_size().alias("library_size"),
        sorted_median("reads").alias("median_count"),
        F.try_divide(array_sum(F.slice("reads", 1, 10)), "total").alias("top10_share"),
        "total",
    )
    metrics_df = checkpoint(metrics_df)
    median_depth_df = exact_median(metrics_df, RUN_KEY, "total", "typical")
    joined_df = salted_join(metrics_df, median_depth_df, RUN_KEY, ["sample_id"])
    return joined_df.selectExpr(
        "* EXCEPT (total, typical)", "try_divide(total, typical) AS relative_depth"
    )


def find_top_expressed_genes(facts: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` genes by read count in each sample, with their share of its reads."""
    sorted_genes_sql = "sort_array(zip_with(reads, genes, (n, gene_id) -> struct(-n AS negated, gene_id)))"
    vectors = sample_vectors(facts.where("expression_value > 0"))
    top_genes_df = vectors.selectExpr(
        *SAMPLE_KEY, "total", f"posexplode(slice({sorted_genes_sql}, 1, {limit:d}))"
    )
    return top_genes_df.selectExpr(
        *SAMPLE_KEY,
        "pos + 1 AS rank",
        "col.gene_id",
        "-col.negated AS expression_value",
        "-col.negated / total AS share",
    )


def find_duplicate_libraries(facts: DataFrame) -> DataFrame:
    """Find samples with identical genes and counts, within or across runs.

    Samples are grouped by the SHA-256 of their contents to avoid pairwise comparisons.
    """
    digest = content_digest().alias("digest")
    digests_df = checkpoint(
        sample_vectors(facts).where("has_reads").select(*SAMPLE_KEY, digest)
    )
    digest_groups_df = digests_df.groupBy("digest").agg(
        F.min(F.struct(*SAMPLE_KEY)).alias("first"), F.count("*").alias("copies")
    )
    return salted_join(
        digests_df, digest_groups_df.where("copies > 1"), ["digest"], SAMPLE_KEY
    ).selectExpr(
        *SAMPLE_KEY,
        "first.run_id AS first_run_id",
        "first.sample_id AS first_sample_id",
        "copies",
    )


def flowcell_confounding(facts: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute Cramer's V between flowcells and biological groups in each run."""
    flowcells_df = sample_flowcells(facts).where(F.isnotnull("flowcell"))
    contingency_df = flowcells_df.join(sample_groups(samples), list(SAMPLE_KEY))
    contingency_df = checkpoint(
        contingency_df.groupBy("run_id", "flowcell", "group_name").count()
    )
    marginal_keys = {
        "samples": RUN_KEY,
        "in_flowcell": (*RUN_KEY, "flowcell"),
        "in_group": (*RUN_KEY, "group_name"),
    }
    with_marginals_df = contingency_df
    for name, key_cols in marginal_keys.items():
        marginal_df = contingency_df.groupBy(*key_cols).agg(F.sum("count").alias(name))
        with_marginals_df = adaptive_skew_join(with_marginals_df, marginal_df, key_cols)

    # Each empty cell adds its expected count to chi-squared, so derive their total by subtraction.
    n = F.col("samples")
    marginal_product = F.col("in_flowcell").cast("decimal(19,0)") * F.col("in_group")
    expected = marginal_product.cast("double") / n
    empty_cells_term = (n.cast("decimal(19,0)") * n - F.sum(marginal_product)).cast(
        "double"
    ) / n
    run_stats_df = with_marginals_df.groupBy("run_id", "samples").agg(
        F.count_distinct("flowcell").alias("flowcell_count"),
        F.count_distinct("group_name").alias("group_count"),
        (F.sum((F.col("count") - expected) ** 2 / expected) + empty_cells_term).alias(
            "chi_squared"
        ),
    )
    max_chi_squared = n * (F.least("flowcell_count", "group_count") - 1)
    cramers_v = F.when(
        max_chi_squared > 0,
        F.sqrt(F.least(F.col("chi_squared") / max_chi_squared, F.lit(1))),
    )
    return run_stats_df.withColumn("cramers_v", cramers_v).drop("chi_squared")
