"""Tests for validating, quarantining and curating raw runs, using synthetic data errors."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq

from exprlake.operators import reshape
from exprlake.operators.validation import evaluate_rules, validate_runs
from exprlake.plans.curate import CURATED, curate
from exprlake.plans.validate import (
    QUARANTINE_TABLES,
    VALIDATION_TABLES,
    quarantine_bad_fields,
    validate,
)
from exprlake.sinks.table_set import TableSet
from exprlake.sources.tsv import Dialect, CountMatrices, SampleSheets
from tests.builders import (
    MATRIX,
    SHEET,
    rows_by_key,
    lines,
    make_manifest,
    make_raw_layer,
    sorted_rows,
)

# Run ID -> (count matrix, sample sheet, expected failed rule, expected failed library).
CASES = {
    "clean": (MATRIX, SHEET, None, None),
    "whole spellings": (MATRIX.replace("5\t6", '4.0\t"1e3"'), SHEET, None, None),
    "windows": ("\ufeff" + MATRIX.replace("\n", "\r\n\r\n"), SHEET, None, None),
    "half a base": (MATRIX.replace("900", "0.5"), SHEET, None, None),
    "blank label": (MATRIX, SHEET.replace("fasted", " "), None, None),
    "long row": (MATRIX.replace("\t9\n", "\t9\t\n"), SHEET, 0, None),
    "long sheet row": (
        MATRIX.replace("Length", "Size"),
        SHEET + "a\tb\tc\td\te\n",
        0,
        None,
    ),
    "swapped": (
        MATRIX.replace("EntrezGeneID\tLength", "Length\tEntrezGeneID"),
        SHEET,
        1,
        None,
    ),
    "no matrix": ("", SHEET, 1, None),
    "no status": (MATRIX, SHEET.replace("Status", "status"), 2, None),
    "no sheet": (MATRIX, "", 2, None),
    "no genes": (MATRIX.partition("\n")[0] + "\n", SHEET, 3, None),
    "no samples": (MATRIX, SHEET.partition("\n")[0] + "\n", 4, None),
    "missing id": (MATRIX.replace("12", "NA"), SHEET, 5, None),
    "repeated id": (MATRIX.replace("12", "1.1e1"), SHEET, 6, None),
    "text length": (MATRIX.replace("700", "long"), SHEET, 7, None),
    "zero length": (MATRIX.replace("700", "0"), SHEET, 8, None),
    "no libraries": ("EntrezGeneID\tLength\n1\t1\n", SHEET, 9, None),
    "same library": (MATRIX.replace("B-2_fc", "A.1_again"), SHEET, 10, None),
    "same name": (MATRIX, SHEET.replace("B.2", "A.1\u00a0"), 11, None),
    "other name": (MATRIX, SHEET.replace("B.2", "b.2"), 12, None),
    "short row": (MATRIX.replace("\t9\n", "\n"), SHEET, 13, "B-2_fc"),
    "minus infinity": (MATRIX.replace("\t8", "\t-inf"), SHEET, 14, "A-1_fc"),
    "left to right": (MATRIX.replace("5\t6", "2.5\tNA"), SHEET, 15, "A-1_fc"),
    "missing label": (MATRIX, SHEET.replace("fasted", ""), 16, None),
}


def _make_tsv_files(
    spark, runs: dict, dialect: Dialect = Dialect()
) -> tuple[CountMatrices, SampleSheets]:
    matrices, sheets = (
        lines(spark, {run_id: case[i] for run_id, case in runs.items()}) for i in (0, 1)
    )
    return CountMatrices.of(matrices, dialect=dialect), SampleSheets.of(
        sheets, dialect=dialect
    )


def test_reports_first_failed_rule_per_run(spark, out):
    results = rows_by_key(validate(*_make_tsv_files(spark, CASES), out))
    actual = {
        run_id: (row.failed_rule, row.failed_library) for run_id, row in results.items()
    }
    assert actual == {run_id: case[2:] for run_id, case in CASES.items()}
    assert results["clean"][1:] == ("PASS", None, None, 2, 2, 4, None)
    assert results["no status"].message.endswith("lacks the columns Status")
    assert (
        "B.2" in results["other name"].message
        and "b.2" in results["other name"].message
    )

    validation_tables = TableSet(spark, out, VALIDATION_TABLES)
    summaries = rows_by_key(validation_tables.read("summaries"))
    assert set(summaries) == {
        run_id for run_id, case in CASES.items() if case[2] is None
    }
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in CASES["windows"][:2]
    ]
    assert [
        summaries["windows"].counts_sha256,
        summaries["windows"].samples_sha256,
    ] == digests
    unmatched_df = validation_tables.read("unmatched_samples").where(
        "run_id = 'other name'"
    )
    assert sorted_rows(unmatched_df, "sample_id", "problem") == [
        ("B.2", "missing"),
        ("b.2", "extra"),
    ]


def test_null_fraction_equal_to_limit_passes(spark):
    single_null_case = CASES["missing label"]
    runs = {
        "one": single_null_case,
        "two": (MATRIX, single_null_case[1].replace("a.fq", "NA")),
    }
    results_df = validate_runs(*_make_tsv_files(spark, runs), null_limit=0.125)
    actual = sorted_rows(results_df, "run_id", "status", "metadata_null_fraction")
    assert actual == [("one", "PASS", 0.125), ("two", "FAIL", 0.25)]


def test_supports_custom_dialect(spark):
    dialect = Dialect(gene_column="Gene", status_column="Arm", missing_label=None)
    sheet = (
        SHEET.replace("Status", "Arm")
        .replace("fasted", "")
        .replace("Glial", "\u2003ΟΔΟΣ ")
    )
    files = _make_tsv_files(
        spark, {"r": (MATRIX.replace("EntrezGeneID", "Gene"), sheet)}, dialect
    )
    assert validate_runs(*files, null_limit=0.5).first().status == "PASS"
    samples = sorted_rows(reshape.sample_dimension(files[1]), "sample_id", "group_name")
    assert samples == [("A.1", "οδος.control"), ("B.2", None)]


def test_supports_numeric_missing_value_token(spark):
    files = _make_tsv_files(
        spark, {"r": (MATRIX, SHEET)}, Dialect(missing_tokens=("", "9"))
    )
    assert validate_runs(*files).first()[2:4] == (13, "B-2_fc")


def test_validates_and_reshapes_very_wide_matrix(spark):
    sample_ids = [f"S{n}" for n in range(30_000)]
    counts = "\t".join("1" for _ in sample_ids)
    matrix = (
        "\t".join(["EntrezGeneID", "Length", *sample_ids])
        + f"\n1\t5\t{counts}\n2\t5\t{counts}.5\n"
    )
    sheet = (
        SHEET.partition("\n")[0]
        + "\n"
        + "".join(f"f\t{sample_id}\ta\tb\n" for sample_id in sample_ids)
    )
    matrices, sheets = _make_tsv_files(spark, {"wide": (matrix, sheet)})
    assert validate_runs(matrices, sheets).first()[2:4] == (15, sample_ids[-1])
    assert sorted_rows(
        reshape.expression_table(matrices).groupBy().sum("expression_value")
    ) == [(60_000,)]


def test_quarantine_locates_invalid_fields_and_clears_fixed_ones(spark, out):
    invalid_matrix = MATRIX + '11.0\t-1\t-2.5\t0.5\tmore\nx\t"NA"\t1,204\n'
    quarantined_df = quarantine_bad_fields(
        CountMatrices.of(lines(spark, {"a": invalid_matrix, "b": invalid_matrix})), out
    )
    assert sorted_rows(quarantined_df.where("run_id = 'a'").drop("run_id")) == [
        (4, 1, "EntrezGeneID", "11.0", "repeated_id"),
        (4, 2, "Length", "-1", "not_positive"),
        (4, 3, "A-1_fc", "-2.5", "negative"),
        (4, 4, "B-2_fc", "0.5", "fraction"),
        (4, 5, None, "more", "surplus"),
        (5, 1, "EntrezGeneID", "x", "not_number"),
        (5, 2, "Length", "NA", "missing"),
        (5, 3, "A-1_fc", "1,204", "not_number"),
        (5, 4, "B-2_fc", None, "missing"),
    ]
    quarantine_bad_fields(CountMatrices.of(lines(spark, {"a": MATRIX})), out)
    remaining_df = TableSet(spark, out, QUARANTINE_TABLES).read("bad_fields")
    assert sorted_rows(remaining_df.groupBy("run_id").count()) == [("b", 9)]


def test_curate_rerun_overwrites_only_the_given_run(spark, out):
    valid_files = (MATRIX, SHEET, make_manifest())
    runs = {
        "a": valid_files,
        "b": valid_files,
        "cut": (MATRIX, SHEET, "{"),
        "invalid": (MATRIX, "", make_manifest()),
    }
    curate(make_raw_layer(spark, {**runs, "unlisted": (MATRIX, SHEET, None)}), out)
    updated_matrix = MATRIX.replace("11\t900\t5\t6\n", "").replace(
        "\t9\n", "\t9007199254740993\n"
    )
    curate(make_raw_layer(spark, {"a": (updated_matrix, SHEET, make_manifest())}), out)

    curated_tables = TableSet(spark, out, CURATED)
    assert sorted_rows(
        curated_tables.read("expression").where("run_id = 'a'").drop("run_id")
    ) == [
        (12, "A.1", "A-1_fc", 8),
        (12, "B.2", "B-2_fc", 9007199254740993),
    ]
    row_counts = sorted_rows(
        curated_tables.read("summaries"),
        "run_id",
        "gene_rows",
        "sample_rows",
        "expression_rows",
    )
    assert row_counts == [("a", 1, 2, 2), ("b", 2, 2, 4)]
    assert sorted_rows(curated_tables.read("manifests")) == [
        ("a", make_manifest()),
        ("b", make_manifest()),
    ]
    footers = [
        pq.read_metadata(path) for path in Path(out, "expression").rglob("*.parquet")
    ]
    assert {f.row_group(0).column(0).compression for f in footers if f.num_rows} == {
        "ZSTD"
    }


def test_invalid_header_skips_only_rules_that_depend_on_that_file(spark):
    matrices = {
        "a": MATRIX.replace("\t5", "\t-5"),
        "b": MATRIX.replace("Length", "Size"),
    }
    sheets = {"a": SHEET.replace("Status", "State"), "b": SHEET.replace("B.2", "A.1")}
    results_df = evaluate_rules(
        CountMatrices.of(lines(spark, matrices)), SampleSheets.of(lines(spark, sheets))
    )
    statuses = "".join(
        row.status[0] for row in results_df.orderBy("run_id", "rule").collect()
    )
    assert (statuses[:17], statuses[17:]) == ("PPFPPPPPPPPSSPFPS", "PFPPPSSSSSSFSSSSP")
