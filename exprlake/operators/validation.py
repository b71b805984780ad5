"""Ordered validation rules that a count matrix and its sample sheet must pass before curation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exprlake.functions.labels import pass_if
from exprlake.operators import raw_checks
from exprlake.skew import sum_by_key, union_by_name
from exprlake.sources.tsv import CountMatrices, SampleSheets, TsvFiles


class ValidationRule(NamedTuple):
    """A validation rule, defined by SQL expressions over a file's metrics.

    ``faults`` counts the violations, and ``details`` supplies the format arguments for ``message``.
    """

    number: int
    name: str
    faults: str
    message: str
    details: tuple[str, ...] = ()
    needs_sheet: bool = False


RULES = (
    ValidationRule(
        0,
        "files_well_formed",
        "unreadable_files + long_rows",
        "files that are not UTF-8: %d, rows with more fields than their header: %d",
        ("unreadable_files", "long_rows"),
    ),
    ValidationRule(
        1,
        "matrix_leading_columns",
        "1 - recognised",
        "the matrix does not start with the gene id and length columns",
    ),
    ValidationRule(
        2,
        "sheet_required_columns",
        "regexp_count(missing_columns, '[^,]+')",
        "the sheet lacks the columns %s",
        ("missing_columns",),
        needs_sheet=True,
    ),
    ValidationRule(3, "matrix_not_empty", "matrix_rows = 0", "the matrix has no rows"),
    ValidationRule(
        4,
        "sheet_not_empty",
        "sheet_rows = 0",
        "the sheet has no rows",
        needs_sheet=True,
    ),
    ValidationRule(
        5, "raw_gene_id_present", "bad_gene_ids", "gene ids are missing or not numbers"
    ),
    ValidationRule(6, "raw_gene_id_unique", "repeated_gene_ids", "gene ids repeat"),
    ValidationRule(
        7,
        "raw_length_present",
        "bad_lengths",
        "gene lengths are missing or not numbers",
    ),
    ValidationRule(
        8,
        "raw_length_positive",
        "non_positive_lengths",
        "gene lengths are zero or less",
    ),
    ValidationRule(
        9,
        "matrix_has_libraries",
        "library_count = 0",
        "the matrix has no library columns",
    ),
    ValidationRule(
        10, "library_ids_unique", "repeated_library_ids", "libraries share a sample id"
    ),
    ValidationRule(
        11,
        "sample_names_unique",
        "repeated_sample_names",
        "sample names repeat",
        needs_sheet=True,
    ),
    ValidationRule(
        12,
        "sample_sets_match",
        "missing_samples + extra_samples",
        "sample ids only in the matrix: %d%s, only in the sheet: %d%s",
        (
            "missing_samples",
            "coalesce(' (first: ' || first_missing || ')', '')",
            "extra_samples",
            "coalesce(' (first: ' || first_extra || ')', '')",
        ),
        needs_sheet=True,
    ),
    ValidationRule(
        13,
        "counts_present",
        "missing_cells",
        "%s has missing counts",
        ("first_bad.library",),
    ),
    ValidationRule(
        14,
        "counts_non_negative",
        "negative_cells",
        "%s has negative counts",
        ("first_bad.library",),
    ),
    ValidationRule(
        15,
        "counts_integral",
        "non_integer_cells",
        "%s has counts that are not whole numbers",
        ("first_bad.library",),
    ),
    ValidationRule(
        16,
        "metadata_null_fraction",
        "if(metadata_null_fraction > null_limit, null_cells, 0)",
        "the share of missing sheet fields is %.6f, above the limit of %.6f",
        ("metadata_null_fraction", "null_limit"),
        needs_sheet=True,
    ),
)

_COUNT_RULES = [rule for rule in RULES if rule.faults in raw_checks.COUNT_ERROR_COLUMNS]
_RULES_REQUIRING_MATRIX_HEADER = {5, 6, 7, 8, 9, 10, 12, 13, 14, 15}
_RULES_REQUIRING_SHEET_HEADER = {11, 12, 16}


def _merge_metrics(key: str, *metric_dfs: DataFrame) -> DataFrame:
    """Aggregate to one row per key, taking the min of ``first_*`` columns and summing the rest."""
    combined_df = union_by_name(*metric_dfs)
    agg_exprs = (
        f"min({name})" if name.startswith("first_") else f"coalesce(sum({name}), 0)"
        for name in combined_df.columns[1:]
    )
    return (
        combined_df.groupBy(key).agg(*map(F.expr, agg_exprs)).toDF(*combined_df.columns)
    )


def _unreadable_file_metrics(source: TsvFiles) -> DataFrame:
    """Return one row per file, so that files containing only blank lines are included too."""
    return source.files.select(
        source.key, F.col("unreadable").alias("unreadable_files")
    )


def _with_matrix_metrics(
    matrices: CountMatrices, *extra_metrics: DataFrame
) -> DataFrame:
    """Compute the matrix metrics and merge them with ``extra_metrics``.

    Libraries are checked left to right, so ``first_bad`` is the violation with the lowest column
    position, then the lowest rule number.
    """
    metrics = _merge_metrics(
        matrices.key,
        raw_checks.header_metrics(matrices),
        matrices.headers.select(matrices.key, F.col("names").alias("first_names")),
        raw_checks.row_metrics(matrices),
        _unreadable_file_metrics(matrices),
        *extra_metrics,
    )
    num_rules = len(_COUNT_RULES)
    rule_number = (_COUNT_RULES[0].number + F.col("first_fault") % num_rules).cast(
        "int"
    )
    library = F.expr(
        f"get(first_names, int(first_fault div {num_rules}) - 1) AS library"
    )
    return metrics.withColumn("first_bad", F.struct(rule_number.alias("rule"), library))


def _passthrough_columns(runs: DataFrame | None) -> list[str]:
    return (
        []
        if runs is None
        else [name for name in runs.columns if name.endswith("_sha256")]
    )


def _compute_run_metrics(
    matrices: CountMatrices,
    sheets: SampleSheets,
    null_limit: float,
    *extra_runs: DataFrame,
) -> DataFrame:
    key = matrices.key
    id_counts = sum_by_key(
        [key, "sample_id"],
        raw_checks.library_id_metrics(matrices),
        raw_checks.sheet_metrics(sheets),
    )
    sample_metrics = id_counts.selectExpr(
        key,
        "sheet_rows",
        "long_rows",
        "null_cells",
        "greatest(library_columns - 1, 0) AS repeated_library_ids",
        "greatest(sheet_rows - 1, 0) AS repeated_sample_names",
        "int(sheet_rows = 0) AS missing_samples",
        "int(library_columns = 0) AS extra_samples",
        "if(sheet_rows = 0, sample_id, NULL) AS first_missing",
        "if(library_columns = 0, sample_id, NULL) AS first_extra",
    )
    passthrough_dfs = (
        runs.select(
            key,
            *(
                F.col(name).alias(f"first_{name}")
                for name in _passthrough_columns(runs)
            ),
        )
        for runs in extra_runs
    )
    missing_columns_df = sheets.headers.select(
        key, sheets.missing_columns().alias("first_lacking")
    )
    metrics = _with_matrix_metrics(
        matrices,
        sample_metrics,
        missing_columns_df,
        _unreadable_file_metrics(sheets),
        *passthrough_dfs,
    )
    required_columns = ",".join(sorted(sheets.dialect.sheet_columns.values()))
    return metrics.withColumns(
        {
            "missing_columns": F.coalesce("first_lacking", F.lit(required_columns)),
            "metadata_null_fraction": raw_checks.null_fraction(sheets),
            "null_limit": F.lit(float(null_limit)),
        }
    )


def _violation_count(rule: ValidationRule) -> Column:
    return F.expr(f"bigint({rule.faults})")


def _first_failure(rules: Sequence[ValidationRule]) -> Column:
    """Return the ``rule`` number and ``message`` of the first violated rule, or null if all pass."""

    def build_failure(rule: ValidationRule) -> Column:
        if rule in _COUNT_RULES:
            is_violated = F.col("first_bad.rule") == rule.number
        else:
            is_violated = _violation_count(rule) > 0
        message = F.format_string(
            f"{rule.name}: {rule.message}", *map(F.expr, rule.details)
        )
        return F.when(
            is_violated,
            F.struct(F.lit(rule.number).alias("rule"), message.alias("message")),
        )

    return F.coalesce(*map(build_failure, rules))


def validate_runs(
    matrices: CountMatrices,
    sheets: SampleSheets,
    null_limit: float = 0.0,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Return each run's first violated rule and ``message``, or its data dimensions if it passes.

    Runs listed in ``runs`` are validated even if both their files are empty, and their checksum
    columns are passed through to the result.
    """
    metrics = _compute_run_metrics(
        matrices, sheets, null_limit, *([] if runs is None else [runs])
    )
    is_valid = F.isnull("failure")
    is_library_failure = F.col("failure.rule") == F.col("first_bad.rule")
    sizes = {
        "gene_count": F.col("matrix_rows"),
        "sample_count": F.col("library_count"),
        "expression_value_count": F.col("matrix_rows") * F.col("library_count"),
    }
    return metrics.withColumn("failure", _first_failure(RULES)).select(
        matrices.key,
        pass_if(is_valid).alias("status"),
        F.col("failure.rule").alias("failed_rule"),
        F.when(is_library_failure, F.col("first_bad.library")).alias("failed_library"),
        *(F.when(is_valid, size).alias(name) for name, size in sizes.items()),
        "metadata_null_fraction",
        "failure.message",
        *(F.col(f"first_{name}").alias(name) for name in _passthrough_columns(runs)),
    )


def evaluate_rules(
    matrices: CountMatrices, sheets: SampleSheets, null_limit: float = 0.0
) -> DataFrame:
    """Count the violations of every rule in every run, so that all can be fixed at once.

    If a file's header is invalid, its fields cannot be interpreted. Rules that depend on those
    fields are marked SKIPPED with null ``faults``; the other file is still fully validated.
    """

    def count_if_applicable(rule: ValidationRule) -> Column:
        matrix_header_ok = F.lit(rule.number not in _RULES_REQUIRING_MATRIX_HEADER) | (
            F.col("recognised") == 1
        )
        sheet_header_ok = F.lit(rule.number not in _RULES_REQUIRING_SHEET_HEADER) | (
            F.col("missing_columns") == ""
        )
        return F.when(matrix_header_ok & sheet_header_ok, _violation_count(rule)).alias(
            "faults"
        )

    results = (
        F.struct(
            F.lit(rule.number).alias("rule"),
            F.lit(rule.name).alias("rule_name"),
            count_if_applicable(rule),
        )
        for rule in RULES
    )
    status = F.when(F.isnull("faults"), "SKIPPED").otherwise(
        pass_if(F.col("faults") == 0)
    )
    metrics = _compute_run_metrics(matrices, sheets, null_limit)
    return metrics.select(matrices.key, F.inline(F.array(*results))).withColumn(
        "status", status
    )


def validate_matrices(matrices: CountMatrices, files: DataFrame) -> DataFrame:
    """Validate the listed matrices without their sample sheets.

    Returns a ``readable`` flag and a failure ``reason``, which is null for a valid matrix.
    """
    key = matrices.key
    id_counts = sum_by_key([key, "sample_id"], raw_checks.library_id_metrics(matrices))
    duplicate_counts = id_counts.selectExpr(
        key, "library_columns - 1 AS repeated_library_ids"
    )
    failure = _first_failure([rule for rule in RULES if not rule.needs_sheet])
    return _with_matrix_metrics(matrices, duplicate_counts, files.select(key)).select(
        key,
        (F.col("unreadable_files") == 0).alias("readable"),
        failure["message"].alias("reason"),
    )
