"""Known-answer tests that check queries on tiny synthetic tables against hand-computed results."""

import json
import math
from datetime import date

import pyarrow.parquet as pq
import pytest

from exprlake.analysis.meta_analysis import pool_studies
from exprlake.cli import QUERIES
from exprlake.sources.tables import SCHEMAS
from tests.builders import (
    MATRIX,
    SHEET,
    arrow_table,
    at,
    delivery,
    sorted_rows,
    run_rows,
    sha256,
    table,
)

# log2(1 + counts per million) of a gene with a quarter, half and three quarters of the reads.
QUARTER, HALF, MOST = (math.log2(1 + 250_000 * n) for n in (1, 2, 3))


@pytest.fixture
def answers(spark, tmp_path):
    """Return a helper that asserts a query's result on the given tables, leaving the rest empty."""

    def assert_query_result(
        query: str, expected: list[tuple], **tables: list[tuple]
    ) -> None:
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, tables.get(name, [])), tmp_path / f"{name}.parquet"
            )
        actual = sorted_rows(QUERIES[query](spark, str(tmp_path)))
        expected_approx = [
            tuple(
                pytest.approx(x, abs=1e-7) if isinstance(x, float) else x for x in row
            )
            for row in sorted(expected, key=repr)
        ]
        assert actual == expected_approx

    return assert_query_result


def _fact_rows(run: str = "r", **samples: list[int]) -> list[tuple]:
    """Build fact rows from each sample's counts, assigning gene IDs from 1."""
    return [
        (run, gene, name, name, count, at(0))
        for name, counts in samples.items()
        for gene, count in enumerate(counts, start=1)
    ]


def _run_row(
    run: str,
    hour: int,
    dataset: str = "d",
    counts_hash: str = "c",
    sheet_hash: str = "s",
) -> tuple:
    return run, dataset, "1", counts_hash, sheet_hash, at(hour)


def _sample_row(
    run: str, sample_id: str, cell_type: str | None, status: str = "control"
) -> tuple:
    return run, sample_id, "f", cell_type, status, f"{cell_type}.{status}"


def test_fingerprint_files_matches_standard_test_vectors(answers):
    md5 = "900150983cd24fb0d6963f7d28e17f72"
    digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    expected = [("abc", True, 3, md5, digest, None, None)]
    answers("fingerprint_files", expected, source_files=[("abc", at(0), b"abc")])


def test_scan_manifest_rejects_injected_end_marker(answers):
    injected_body = '{"dataset":"x"},{"_end":"end"}] junk'
    answers(
        "scan_manifest", [("r", False, *[None] * 9)], manifests=[("r", injected_body)]
    )


def test_normalize_expression(answers):
    expected = [
        ("r", 1, "A", 250_000.0, QUARTER, 500_000.0, 800_000.0),
        ("r", 2, "A", 250_000.0, QUARTER, 125_000.0, 200_000.0),
        ("r", 3, "A", 500_000.0, HALF, None, None),
    ]
    lengths = [("r", 1, 500), ("r", 2, 100), ("r", 2, 2000), ("r", 3, 0)]
    answers(
        "normalize_expression",
        expected,
        fact_expression=_fact_rows(A=[1, 1, 2]),
        dim_gene=lengths,
    )


def test_median_ratio_size_factors(answers):
    # B's ratios to the geometric means are 2 and 8. Gene 3 is excluded because A's count is zero.
    facts = _fact_rows(A=[1, 1, 0], B=[4, 64, 9], silent=[0, 0, 0])
    expected = [("r", "A", 2, 0.25), ("r", "B", 2, 4.0)]
    answers("median_ratio_size_factors", expected, fact_expression=facts)


def test_quantile_normalize(answers):
    # The target quantiles are 2, 4 and 7. B's tied counts of 3 get the mean of the first two.
    values = {"A": [4.0, 2.0, 7.0], "B": [7.0, 3.0, 3.0]}
    expected = [
        ("r", n + 1, name, x) for name, row in values.items() for n, x in enumerate(row)
    ]
    answers(
        "quantile_normalize",
        expected,
        fact_expression=_fact_rows(A=[5, 1, 6, 9], B=[8, 3, 3]),
    )


def test_most_variable_genes(answers):
    expected = [("r", rank, rank + 1, 2, HALF / 2, HALF**2 / 2) for rank in (1, 2)]
    answers(
        "most_variable_genes",
        expected,
        fact_expression=_fact_rows(A=[2, 2, 0], B=[1, 0, 1]),
    )


def test_cell_type_atlas(answers):
    runs = [_run_row("old", 0), _run_row("new", 1), _run_row("other", 0, "e")]
    facts = (
        _fact_rows("old", A=[9, 9])
        + _fact_rows("new", A=[1, 3], B=[2, 2])
        + _fact_rows("other", A=[3, 1])
    )
    labels = [_sample_row(run, "A", "glial") for run, *_ in runs] + [
        _sample_row("new", "B", "basal")
    ]
    glial_mean = (QUARTER + MOST) / 2
    expected = [
        (gene, "glial", 2, 2, 1.0, glial_mean, glial_mean - HALF) for gene in (1, 2)
    ]
    expected += [(gene, "basal", 1, 1, 1.0, HALF, HALF - glial_mean) for gene in (1, 2)]
    answers(
        "cell_type_atlas",
        expected,
        dim_run=runs,
        fact_expression=facts,
        dim_sample=labels,
    )


def test_flowcell_confounding(answers):
    # The contingency table [[2, 1], [0, 1]] has a chi-squared statistic of 4/3.
    design = {"A": "x1", "B": "x1", "C": "x2", "D": "y2"}
    facts = [
        ("r", 1, s, f"{s}_{flowcell}_bar_lane_read", 1, at(0))
        for s, (flowcell, _) in design.items()
    ]
    labels = [_sample_row("r", s, group) for s, (_, group) in design.items()]
    expected = [("r", 4, 2, 2, math.sqrt(1 / 3))]
    answers("flowcell_confounding", expected, fact_expression=facts, dim_sample=labels)


def test_stage_funnel(answers):
    events = [("a", "validate", 0), ("a", "transform", 1), ("a", "transform", 9)]
    events += [("a", "quality", 3)]
    events += [("b", "validate", 0), ("b", "transform", 2)]
    rows = [(run, stage, at(hour), "{}") for run, stage, hour in events]
    rows.append(("b", "load", at(3), "{"))
    expected = [
        ("validate", 2, 0, None, None),
        ("transform", 2, 1, 5400.0, 7200.0),
        ("load", 0, 0, None, None),
        ("quality", 1, 1, None, None),
    ]
    answers(
        "stage_funnel",
        [(date(2025, 3, 1), *row) for row in expected],
        stage_results=rows,
    )


def test_quality_failure_trend(answers):
    def make_result(run: str, hour: int, *checks: dict) -> tuple:
        return run, "quality", at(hour), json.dumps({"checks": checks})

    failing_check = {
        "check_name": "x",
        "status": "pass",
        "records_checked": 5,
        "records_failed": 2,
    }
    rows = [make_result("a", 0, failing_check, failing_check)] * 2
    rows += [
        make_result("b", 47, {"check_name": "x", "status": "PASS"}),
        make_result("b", 48, {}),
    ]
    expected = [
        (date(2025, 2, 24), "x", 3, 2, 1, 10, 4),
        (date(2025, 3, 3), None, 1, 1, 1, 0, 0),
    ]
    answers("quality_failure_trend", expected, stage_results=rows)


def test_run_expression_diff(answers):
    facts = _fact_rows("b", A=[1, 2, 0]) + _fact_rows("a", A=[1, 5], B=[7])
    changes = [
        (1, "B", None, 7, "added"),
        (2, "A", 2, 5, "changed"),
        (3, "A", 0, None, "removed"),
    ]
    expected = [("d", "a", "b", *change) for change in changes]
    runs = [_run_row("a", 0), _run_row("b", 0)]
    answers("run_expression_diff", expected, dim_run=runs, fact_expression=facts)


def test_sample_label_history(answers):
    runs = [_run_row(run, hour) for hour, run in enumerate("abcde")]
    labels = [
        _sample_row(run, "A", cell_type)
        for run, cell_type in zip("abde", ("x", "x", None, "x"))
    ]
    expected = [
        ("d", "A", 1, "x", "control", "a", at(0), at(3)),
        ("d", "A", 2, None, "control", "d", at(3), at(4)),
        ("d", "A", 3, "x", "control", "e", at(4), None),
    ]
    answers("sample_label_history", expected, dim_run=runs, dim_sample=labels)


def test_run_lineage_families(answers):
    runs = [
        _run_row("a", 2, "d", "1", "2"),
        _run_row("b", 1, "e", "1", "3"),
        _run_row("c", 3, "d", "4", "3"),
    ]
    runs += [
        _run_row("crossed", 0, "d", "2", None),
        _run_row("blank", 0, "d", None, None),
    ]
    expected = [(run, "b", 3, 2) for run in "abc"] + [
        (r, r, 1, 1) for r in ("crossed", "blank")
    ]
    answers("run_lineage_families", expected, dim_run=runs)


def test_pooling_two_studies(spark):
    # Gene 1 has Q = 8 with one degree of freedom and a scale of 1, so tau squared is 7.
    effects = [
        ("a", 1, 0.0),
        ("b", 1, 4.0),
        ("a", 2, 0.0),
        ("b", 2, 0.0),
        ("a", 3, 9.0),
    ]
    studies = table(spark, "run_id string, gene_id long, effect double", effects)
    studies = studies.selectExpr(
        "*", "1D AS variance", "'t' AS cell_type", "'s' AS status"
    )
    p_value = math.erfc(math.sqrt(0.5))
    first, second = (row[2:] for row in sorted_rows(pool_studies(studies)))
    assert first == pytest.approx((1, 2, 7, 2, 2, p_value, 2 * p_value), rel=1e-12)
    assert second == pytest.approx((2, 2, 0, 0, math.sqrt(0.5), 1, 1))


def test_meta_analysis_deduplicates_republished_data(answers):
    runs = [
        _run_row("a", 0),
        _run_row("a again", 1),
        _run_row("b", 0, "e", "other", "other"),
    ]
    counts = {"c1": [1, 3], "c2": [1, 3], "t1": [1, 3], "t2": [3, 1]}
    facts = [fact for run, *_ in runs for fact in _fact_rows(run, **counts)]
    statuses = {"c": "control", "t": "treated"}
    labels = [
        _sample_row(run, name, "x", statuses[name[0]])
        for run, *_ in runs
        for name in counts
    ]
    # In each study the effect size equals its standard error.
    effect_size = (MOST - QUARTER) / 2
    p_value = math.erfc(1)
    expected = [
        (
            "x",
            "treated",
            gene,
            2,
            0.0,
            sign * effect_size,
            effect_size / math.sqrt(2),
            p_value,
            p_value,
        )
        for gene, sign in ((1, 1), (2, -1))
    ]
    tables = {"dim_run": runs, "fact_expression": facts, "dim_sample": labels}
    answers("expression_meta_analysis", expected, **tables)


def test_reconcile_with_sources(answers):
    _, files = delivery("in")
    runs = [
        _run_row("a", 0, "d", sha256(MATRIX).upper(), sha256(SHEET)),
        _run_row("lost", 0, "d", None),
    ]
    genes = [("a", 11, 900), ("a", 12, 700), ("lost", 1, 1)]
    facts = [("a", 11, "A.1", "A-1_fc", count, at(0)) for count in (5, 5, None)]
    expected = [
        ("a", "dim_gene", "in/counts.gz", 2, 2, 0, 0, "MATCH"),
        ("a", "dim_sample", "in/samples.txt", 0, 2, 2, 0, "DIFFERS"),
        ("a", "fact_expression", "in/counts.gz", 3, 4, 3, 2, "DIFFERS"),
    ]
    for name, stored_count in {
        "dim_gene": 1,
        "dim_sample": 0,
        "fact_expression": 0,
    }.items():
        expected.append(
            ("lost", name, None, stored_count, None, None, None, "NO_SOURCE")
        )
    tables = {"dim_run": runs, "dim_gene": genes, "fact_expression": facts}
    files_with_duplicate = [*files, ("later copy", at(0), MATRIX.encode())]
    answers(
        "reconcile_with_sources", expected, source_files=files_with_duplicate, **tables
    )


def test_sql_gated_reports_count_all_check_types(answers):
    tables = {name: rows + run_rows("b")[name] for name, rows in run_rows("a").items()}
    scripts = [
        (
            "library_depth.sql",
            "SELECT run_id, if(run_id = 'a', 'PASS', NULL) status FROM dim_gene",
        ),
        ("plausible_sizes.sql", "SELECT 'PASS' AS status FROM pipeline_run"),
        ("replicates.sql", "DROP TABLE dim_run"),
    ]
    expected = [("a", 14, 2, "FAIL", None), ("b", 14, 4, "FAIL", None)]
    answers("sql_gated_reports", expected, check_scripts=scripts, **tables)
