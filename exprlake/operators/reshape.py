"""Reshape wide-format text into typed gene and sample dimensions and a long-format fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import group_name, parse_sample_id
from exprlake.functions.numbers import with_parsed_number
from exprlake.sources.tsv import CountMatrices, SampleSheets


def parse_gene_rows(matrices: CountMatrices) -> DataFrame:
    """Return the matrix rows with their id and length parsed into ``gene`` and ``length``."""
    rows = with_parsed_number(matrices.gene_rows(), "gene_text", "gene")
    return with_parsed_number(rows, "length_text", "length")


def gene_dimension(matrices: CountMatrices) -> DataFrame:
    """Return each row's gene id and length, truncated toward zero, or null if non-numeric."""
    return parse_gene_rows(matrices.recognised()).select(
        matrices.key,
        "line_no",
        F.col("gene.value").alias("gene_id"),
        F.col("length.value").alias("gene_length"),
    )


def sample_dimension(sheets: SampleSheets) -> DataFrame:
    """Return each sheet row with a trimmed sample id, trimmed lowercase labels and group name."""
    samples = sheets.recognised().sample_rows()
    return samples.select(
        sheets.key,
        "line_no",
        "file_name",
        sheets.label("sample_name").alias("sample_id"),
        F.lower(sheets.label("cell_type")).alias("cell_type"),
        F.lower(sheets.label("status")).alias("status"),
    ).withColumn("group_name", group_name("cell_type", "status"))


def expression_table(matrices: CountMatrices) -> DataFrame:
    """Unpivot the matrices to one fact per row and library, including zeros and nulls.

    Lines are joined to their header before being exploded, so the facts are never shuffled.
    """
    rows = with_parsed_number(matrices.recognised().gene_rows(), "gene_text", "gene")
    cells = matrices.unpivot(
        rows.withColumn("gene_id", F.col("gene.value")), "line_no", "gene_id"
    )
    return with_parsed_number(cells, "count_text", "count").select(
        matrices.key,
        "line_no",
        "position",
        "gene_id",
        parse_sample_id("library_name").alias("sample_id"),
        "library_name",
        F.col("count.value").alias("expression_value"),
    )
