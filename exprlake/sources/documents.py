"""Parse JSON manifests and stage summaries using explicit schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.functions.json_text import is_json_object, parse_json_object
from exprlake.functions.times import parse_instant
from exprlake.sources.files import read_file_bodies, list_files

MANIFEST_SCHEMA = """
    dataset string, pipeline_version string, retrieved_at string, run_id string,
    sources struct<
        counts struct<
            compressed_bytes long, compressed_sha256 string, md5 string, output_bytes long,
            output_filename string, sha256 string, source_format string, url string>,
        samples struct<bytes long, filename string, md5 string, sha256 string, url string>>
"""

CHECK_SCHEMA = (
    "check_name string, records_checked long, records_failed long, status string"
)

SUMMARY_SCHEMAS = {
    "validate": """
        checked_at string, counts_sha256 string, expression_value_count long, gene_count long,
        metadata_null_fraction double, run_id string, sample_count long, samples_sha256 string,
        status string
    """,
    "transform": """
        expression_rows long, gene_rows long, run_id string, sample_rows long, status string,
        transformed_at string
    """,
    "load": """
        loaded_at string, run_id string, status string,
        tables struct<dim_gene long, dim_sample long, fact_expression long>
    """,
    "quality": f"""
        check_count long, checked_at string, checks array<struct<{CHECK_SCHEMA}>>,
        failed_count long, run_id string, status string
    """,
}

STAGES = tuple(SUMMARY_SCHEMAS)
SUMMARY_KEY = ("run_id", "stage", "saved_at")
ROW_COUNTS = ("genes", "samples", "expression_rows")

# Per-stage JSON field paths for the common columns used to compare stages.
_SUMMARY_PATHS = {
    "validate": {
        "reported_at": "checked_at",
        "genes": "gene_count",
        "samples": "sample_count",
        "expression_rows": "expression_value_count",
    },
    "transform": {
        "reported_at": "transformed_at",
        "genes": "gene_rows",
        "samples": "sample_rows",
        "expression_rows": "expression_rows",
    },
    "load": {
        "reported_at": "loaded_at",
        "genes": "tables.dim_gene",
        "samples": "tables.dim_sample",
        "expression_rows": "tables.fact_expression",
    },
    "quality": {"reported_at": "checked_at"},
}


def scan_manifests(manifests: DataFrame, key: str = "run_id") -> DataFrame:
    """Parse and flatten each manifest ``body``. Parsed fields are null if it is not ``readable``."""
    manifest = F.when(F.col("readable"), parse_json_object("body", MANIFEST_SCHEMA))
    return (
        manifests.withColumn("readable", is_json_object("body"))
        .withColumn("manifest", manifest)
        .select(
            key,
            "readable",
            "manifest.dataset",
            "manifest.pipeline_version",
            parse_instant(F.col("manifest.retrieved_at")).alias("retrieved_at"),
            F.col("manifest.sources.counts.url").alias("counts_url"),
            F.col("manifest.sources.counts.output_bytes").alias("counts_bytes"),
            F.col("manifest.sources.counts.sha256").alias("counts_sha256"),
            F.col("manifest.sources.samples.url").alias("samples_url"),
            F.col("manifest.sources.samples.bytes").alias("samples_bytes"),
            F.col("manifest.sources.samples.sha256").alias("samples_sha256"),
        )
    )


def scan_manifest_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Parse and flatten every ``.json`` manifest under a folder, keyed by ``url``."""
    files = list_files(spark, folder).where(F.col("url").endswith(".json"))
    return scan_manifests(read_file_bodies(files), "url")


def is_accepted() -> Column:
    """Check that a stage result has a known stage and its body is one complete JSON object."""
    return F.col("stage").isin(*STAGES) & is_json_object("body")


def scan_summaries(stage_results: DataFrame) -> DataFrame:
    """Parse each summary with its stage's schema and normalize it to common columns.

    Rows that are not ``accepted`` keep their ``body`` and have nulls in all parsed fields.
    """

    def coalesce_stage_field(name: str) -> Column:
        paths = (
            f"{stage}.{fields[name]}"
            for stage, fields in _SUMMARY_PATHS.items()
            if name in fields
        )
        return F.coalesce(*paths)

    parsed_by_stage = {
        stage: F.when(
            F.col("accepted") & (F.col("stage") == stage),
            parse_json_object("body", schema),
        )
        for stage, schema in SUMMARY_SCHEMAS.items()
    }
    return (
        stage_results.withColumn("accepted", is_accepted())
        .withColumns(parsed_by_stage)
        .select(
            *SUMMARY_KEY,
            "accepted",
            F.coalesce(*(f"{stage}.status" for stage in STAGES)).alias("status"),
            parse_instant(coalesce_stage_field("reported_at")).alias("reported_at"),
            *(coalesce_stage_field(name).alias(name) for name in ROW_COUNTS),
            "quality.check_count",
            "quality.failed_count",
            "body",
        )
    )
