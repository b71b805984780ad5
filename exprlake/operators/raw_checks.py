"""Checks that count and locate errors in raw matrices and sample sheets, without fixing them.

Each ``*_metrics`` function counts one category of errors per file. The reports here detail one
category each, and ``validation`` aggregates all categories into an overall status.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import pass_if
from exprlake.functions.numbers import (
    PLAIN_INTEGER_PATTERN,
    exact_sum,
    with_parsed_number,
)
from exprlake.operators.quality import build_check_results
from exprlake.operators.reshape import parse_gene_rows
from exprlake.skew import sum_by_key, salted_join, adaptive_skew_join, union_by_name
from exprlake.sources.tsv import (
    FIRST_LIBRARY_POSITION,
    Dialect,
    CountMatrices,
    SampleSheets,
)

COUNT_ERROR_COLUMNS = ("missing_cells", "negative_cells", "non_integer_cells")

_PLAIN_COUNTS_PATTERN = rf"\A[^\t]*+\t[^\t]*+(?:\t{PLAIN_INTEGER_PATTERN})*+\r?\z"


def _count_by_condition(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _width_error_conditions() -> dict[str, Column]:
    return {
        "short_rows": F.size("fields") < F.col("width"),
        "long_rows": F.size("fields") > F.col("width"),
    }


def _is_negative(text_col: str, number_col: str) -> Column:
    return F.coalesce(F.col(f"{number_col}.sign") < 0, F.col(text_col) == "-inf")


def _needs_full_validation(dialect: Dialect) -> Column:
    """Return false for the common fast path: rows of the right width with plain integer counts."""
    if any(token.isdigit() for token in dialect.missing_tokens):
        return F.lit(True)
    return ~F.col("line").rlike(_PLAIN_COUNTS_PATTERN) | (
        F.size("fields") != F.col("width")
    )


def header_metrics(matrices: CountMatrices) -> DataFrame:
    """Return each matrix's ``library_count`` and whether its header is ``recognised``."""
    return matrices.headers.select(
        matrices.key,
        matrices.leading_columns_ok().cast("long").alias("recognised"),
        F.greatest(F.col("width") - FIRST_LIBRARY_POSITION + 1, F.lit(0)).alias(
            "library_count"
        ),
    )


def _count_error_conditions() -> dict[str, Column]:
    conditions = (
        F.isnull("count_text"),
        _is_negative("count_text", "count"),
        F.isnotnull("count_text") & ~F.col("count.whole"),
    )
    return dict(zip(COUNT_ERROR_COLUMNS, conditions))


def row_metrics(matrices: CountMatrices) -> DataFrame:
    """Count rows and width, id, length and count errors per matrix and gene id in a single pass.

    ``first_fault`` encodes the leftmost invalid library and its first error type, as the library's
    position times three plus the error's index in ``COUNT_ERROR_COLUMNS``.
    """
    last_position = F.when(
        _needs_full_validation(matrices.dialect), F.col("width")
    ).otherwise(0)
    # The position before the first library holds the row-level metrics and is often the only one.
    positions = F.sequence(
        F.lit(FIRST_LIBRARY_POSITION - 1),
        F.greatest(last_position, F.lit(FIRST_LIBRARY_POSITION - 1)),
    )
    raw_values = F.transform(positions, lambda position: F.get("fields", position - 1))
    rows = parse_gene_rows(matrices).withColumns(_width_error_conditions())
    fields = rows.select(
        matrices.key,
        "gene",
        "length",
        *_width_error_conditions(),
        F.posexplode(raw_values),
    )
    fields = fields.withColumn("count_text", matrices.dialect.value(F.col("col")))

    row_conditions = {
        "matrix_rows": F.lit(True),
        **{name: F.col(name) for name in _width_error_conditions()},
        "bad_gene_ids": F.isnull("gene.value"),
        "bad_lengths": F.isnull("length.value"),
        "non_positive_lengths": F.col("length.sign") <= 0,
    }
    is_row_level = F.col("pos") == 0
    position = F.col("pos") + FIRST_LIBRARY_POSITION - 1
    cell_errors = {
        name: ~is_row_level & error for name, error in _count_error_conditions().items()
    }
    conditions = {
        name: is_row_level & condition for name, condition in row_conditions.items()
    } | cell_errors
    error_codes = (
        F.when(error, position * len(cell_errors) + i)
        for i, error in enumerate(cell_errors.values())
    )
    gene_metrics = (
        with_parsed_number(fields, "count_text", "count")
        .groupBy(matrices.key, F.col("gene.exact").alias("id"))
        .agg(
            *_count_by_condition(conditions),
            F.min(F.coalesce(*error_codes)).alias("first_fault"),
        )
    )
    duplicate_count = F.when(F.isnotnull("id"), F.col("matrix_rows") - 1)
    return gene_metrics.withColumn("repeated_gene_ids", duplicate_count).drop("id")


def library_count_metrics(matrices: CountMatrices) -> DataFrame:
    """Count missing, negative and non-integer cells per library, skipping fast-path rows."""
    cells = matrices.unpivot(
        matrices.gene_rows().where(_needs_full_validation(matrices.dialect))
    )
    return (
        with_parsed_number(cells, "count_text", "count")
        .groupBy(matrices.key, "position", "library_name")
        .agg(*_count_by_condition(_count_error_conditions()))
    )


def sheet_metrics(sheets: SampleSheets) -> DataFrame:
    """Return per-row metrics: ``sheet_rows`` = 1, width errors and missing required fields."""
    null_cells = sum(
        F.isnull(name).cast("int") for name in sheets.dialect.sheet_columns
    )
    metrics = {
        "sheet_rows": F.lit(1),
        **_width_error_conditions(),
        "null_cells": null_cells,
    }
    return sheets.sample_rows().select(
        sheets.key,
        sheets.label("sample_name").alias("sample_id"),
        *(value.alias(name) for name, value in metrics.items()),
    )


def library_id_metrics(matrices: CountMatrices) -> DataFrame:
    """Return one row per library, with its sample id and ``library_columns`` = 1."""
    return matrices.libraries().select(
        matrices.key, "sample_id", F.lit(1).alias("library_columns")
    )


def with_missing_columns(runs: DataFrame, sheets: SampleSheets) -> DataFrame:
    """Add the list of required columns missing from each run's sheet (all, if it has no sheet)."""
    missing = sheets.headers.select(
        sheets.key, sheets.missing_columns().alias("missing_columns")
    )
    required_columns = ",".join(sorted(sheets.dialect.sheet_columns.values()))
    return runs.join(missing, sheets.key, "left").fillna(
        {"missing_columns": required_columns}
    )


def null_fraction(sheets: SampleSheets) -> Column:
    """Return the fraction of required fields that are null, from summed :func:`sheet_metrics`."""
    return F.try_divide(
        "null_cells", len(sheets.dialect.sheet_columns) * F.col("sheet_rows")
    )


def structure_checks(matrices: CountMatrices, sheets: SampleSheets) -> DataFrame:
    """Report all header, empty-file and row-width errors for each run."""
    key = matrices.key
    width_metrics = (
        files.rows()
        .groupBy(key)
        .agg(F.count("*").alias(name), *_count_by_condition(_width_error_conditions()))
        for name, files in (("matrix_rows", matrices), ("sheet_rows", sheets))
    )
    is_valid = F.expr(
        "recognised = 1 AND missing_columns = '' AND long_rows = 0 "
        "AND least(library_count, matrix_rows, sheet_rows) > 0"
    )
    file_keys = (source.files.select(key) for source in (matrices, sheets))
    metrics = sum_by_key([key], header_metrics(matrices), *width_metrics, *file_keys)
    return with_missing_columns(metrics, sheets).select(
        key,
        (F.col("recognised") == 1).alias("leading_columns_ok"),
        "missing_columns",
        "library_count",
        "matrix_rows",
        "sheet_rows",
        "short_rows",
        "long_rows",
        pass_if(is_valid).alias("status"),
    )


def gene_checks(matrices: CountMatrices) -> DataFrame:
    """Check each recognised matrix: gene ids present and unique, lengths present and positive."""
    matrices, key = matrices.recognised(), matrices.key
    failure_columns = {
        "raw_gene_id_present": "bad_gene_ids",
        "raw_gene_id_unique": "repeated_gene_ids",
        "raw_length_present": "bad_lengths",
        "raw_length_positive": "non_positive_lengths",
    }
    checks = build_check_results(
        {name: ("matrix_rows", failed) for name, failed in failure_columns.items()}
    )
    metrics = sum_by_key([key], matrices.headers.select(key), row_metrics(matrices))
    return metrics.select(key, F.inline(checks))


def library_count_checks(matrices: CountMatrices) -> DataFrame:
    """Report missing, negative and non-integer counts per library of each recognised matrix."""
    matrices, key = matrices.recognised(), matrices.key
    library_key = [key, "position", "library_name"]
    row_counts = matrices.libraries("height").select(*library_key, "height")
    return sum_by_key(library_key, row_counts, library_count_metrics(matrices)).select(
        *library_key,
        F.col("height").alias("records_checked"),
        *COUNT_ERROR_COLUMNS,
        pass_if(F.greatest(*COUNT_ERROR_COLUMNS) == 0).alias("status"),
    )


def library_totals(matrices: CountMatrices) -> DataFrame:
    """Return each library column's row count, and the number and sum of its integer counts."""
    library_key = [matrices.key, "position", "library_name"]
    cells = with_parsed_number(
        matrices.unpivot(matrices.gene_rows(), "line_no"), "count_text", "count"
    )
    integer_value = F.when(F.col("count.whole"), F.col("count.value")).alias("whole")
    return (
        union_by_name(
            cells.select(*library_key, "line_no", integer_value),
            matrices.libraries().select(*library_key),
        )
        .groupBy(*library_key)
        .agg(
            F.count("line_no").alias("row_count"),
            F.count("whole").alias("whole_cells"),
            F.when(F.count("whole") == 0, 0)
            .otherwise(exact_sum("whole"))
            .alias("total_count"),
        )
    )


def library_collisions(matrices: CountMatrices) -> DataFrame:
    """Return each library's sample id, flagging ids that are duplicated within the matrix."""
    libraries = matrices.libraries()
    sample_key = [matrices.key, "sample_id"]
    duplicates = libraries.groupBy(*sample_key).count().where("count > 1")
    return adaptive_skew_join(libraries, duplicates, sample_key, "left").select(
        *libraries.columns, F.isnotnull("count").alias("collides")
    )


def unmatched_samples(matrices: CountMatrices, sheets: SampleSheets) -> DataFrame:
    """Return sample ids that do not match one-to-one between a recognised matrix and its sheet."""
    matrices, sheets, key = matrices.recognised(), sheets.recognised(), matrices.key
    comparable_keys = matrices.headers.select(key).join(sheets.headers.select(key), key)
    id_counts = sum_by_key(
        [key, "sample_id"], library_id_metrics(matrices), sheet_metrics(sheets)
    )
    unmatched = id_counts.where("library_columns != 1 OR sheet_rows != 1")
    mismatch_type = (
        F.when(F.col("sheet_rows") == 0, "missing")
        .when(F.col("library_columns") == 0, "extra")
        .otherwise("repeated")
    )
    return salted_join(unmatched, comparable_keys, [key], ["sample_id"]).select(
        key,
        "sample_id",
        "library_columns",
        "sheet_rows",
        mismatch_type.alias("problem"),
    )


def metadata_null_fraction(sheets: SampleSheets, threshold: float = 0.0) -> DataFrame:
    """Check that each recognised sheet's required-field null fraction is at most ``threshold``."""
    metrics = sum_by_key(
        [sheets.key], sheet_metrics(sheets.recognised()).drop("sample_id")
    )
    return metrics.select(
        sheets.key,
        "sheet_rows",
        "null_cells",
        null_fraction(sheets).alias("null_fraction"),
        pass_if(null_fraction(sheets) <= threshold).alias("status"),
    )


def _find_duplicate_gene_ids(matrices: CountMatrices) -> DataFrame:
    """Return gene id fields that are numerically equal to the id on an earlier line."""
    gene_key = [matrices.key, "id"]
    ids = with_parsed_number(matrices.gene_rows(), "gene_text", "gene").select(
        matrices.key,
        "line_no",
        F.col("gene_text").alias("raw_value"),
        _explode_non_null(F.col("gene.exact")).alias("id"),
    )
    occurrences = ids.groupBy(*gene_key).agg(
        F.min("line_no").alias("first"), F.count("*").alias("lines")
    )
    duplicates = adaptive_skew_join(
        ids, occurrences.where("lines > 1"), gene_key
    ).where("line_no > first")
    return duplicates.select(
        matrices.key,
        "line_no",
        F.lit(1).alias("position"),
        F.lit(matrices.dialect.gene_column).alias("column_name"),
        "raw_value",
        F.lit("repeated_id").alias("reason"),
    )


def _explode_non_null(value: Column) -> Column:
    """Select a value and drop rows where it is null, using explode to avoid predicate pushdown."""
    return F.explode(F.when(value.isNotNull(), F.array(value)))


def bad_fields(matrices: CountMatrices) -> DataFrame:
    """Return the location, raw value and ``reason`` for invalid fields in recognised matrices."""
    matrices, key = matrices.recognised(), matrices.key
    named_fields = F.arrays_zip("names", "fields")
    id_and_length = F.slice(named_fields, 1, 2)
    fields_to_check = F.when(
        _needs_full_validation(matrices.dialect), named_fields
    ).otherwise(id_and_length)
    fields = (
        matrices.rows("names")
        .select(key, "line_no", F.posexplode(fields_to_check).alias("index", "field"))
        .select(
            key,
            "line_no",
            (F.col("index") + 1).alias("position"),
            F.col("field.names").alias("column_name"),
            F.col("field.fields").alias("raw_value"),
        )
    )
    is_count = F.col("position") >= FIRST_LIBRARY_POSITION
    reason = (
        F.when(F.isnull("column_name"), "surplus")
        .when(matrices.dialect.value(F.col("raw_value")).isNull(), "missing")
        .when(is_count & _is_negative("raw_value", "number"), "negative")
        .when(F.isnull("number.value"), "not_number")
        .when((F.col("position") == 2) & (F.col("number.sign") <= 0), "not_positive")
        .when(is_count & ~F.col("number.whole"), "fraction")
    )
    parsed_fields = with_parsed_number(fields, "raw_value", "number")
    invalid_fields = parsed_fields.select(
        *fields.columns, _explode_non_null(reason).alias("reason")
    )
    return invalid_fields.unionByName(_find_duplicate_gene_ids(matrices))
