"""Export the star schema as wide count matrices and sample sheets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.operators.constraints import meets_constraints
from exprlake.operators.quality import passes_all_checks, run_tallies
from exprlake.operators.sample_labels import sample_libraries
from exprlake.packing import collect_arrays
from exprlake.session import checkpoint
from exprlake.skew import union_by_name, with_row_number
from exprlake.sources.tables import CELL_KEY, GENE_KEY, RUN_KEY, SAMPLE_KEY, Star
from exprlake.sources.tsv import Dialect


def exportable_runs(star: Star) -> Star:
    """Filter to non-empty runs that pass all constraints and checks, and so have a complete matrix."""
    is_exportable = meets_constraints() & passes_all_checks() & (F.col("fact_rows") > 0)
    return star.passing(checkpoint(run_tallies(star)), is_exportable)


def _in_sample_order(field: Column) -> Column:
    """Collect ``field`` into an array sorted by ``sample_id``. Each group is only one output line."""
    fields = F.collect_list(F.struct("sample_id", field.alias("field")))
    return F.sort_array(fields)["field"].cast("array<string>").alias("fields")


def matrix_lines(star: Star, dialect: Dialect = Dialect()) -> DataFrame:
    """Return the numbered lines of each complete run's matrix, genes and samples in ascending order."""
    libraries = sample_libraries(star.facts)
    headers = libraries.groupBy("run_id").agg(_in_sample_order(F.col("library_name")))
    gene_headers = F.lit(dialect.gene_column), F.lit(dialect.length_column)
    headers = headers.select(
        "run_id",
        F.lit(1).alias("line_no"),
        F.concat_ws("\t", *gene_headers, "fields").alias("line"),
    )

    counts = collect_arrays(
        star.facts.select(*CELL_KEY, "expression_value"), GENE_KEY, "fields"
    )
    counts = counts.withColumn(
        "fields", F.col("fields.expression_value").cast("array<string>")
    )
    rows = counts.join(
        with_row_number(star.genes, RUN_KEY, ["gene_id"]), list(GENE_KEY)
    ).select(
        "run_id",
        (F.col("position") + 1).alias("line_no"),
        F.concat_ws("\t", "gene_id", "gene_length", "fields").alias("line"),
    )
    return union_by_name(headers, rows)


def sheet_lines(star: Star, dialect: Dialect = Dialect()) -> DataFrame:
    """Return each run's sample sheet lines. The header has a null ``sample_id``, so it sorts first."""
    header = F.lit("\t".join(dialect.sheet_columns.values())).alias("line")
    row = F.concat_ws("\t", "file_name", "sample_id", "cell_type", "status").alias(
        "line"
    )
    return union_by_name(
        star.runs.select("run_id", header), star.samples.select(*SAMPLE_KEY, row)
    )
