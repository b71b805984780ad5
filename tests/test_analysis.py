"""Tests for analyses with edge-case inputs, small block sizes, or no SQL equivalent."""

import math

import duckdb
import numpy as np
import pandas as pd
import pytest

from exprlake.analysis import (
    coexpression,
    correlation,
    differential,
    label_check,
    normalization,
    polish,
)
from exprlake.functions.significance import student_t_two_sided_p
from exprlake.operators import profiling
from exprlake.queries import expression_sql
from exprlake.sources.tables import CELL_KEY, SAMPLE_KEY, Star
from tests.builders import rows_by_key, facts, sorted_rows, table
from tests.comparison import assert_matches_sql, assert_same_table

SMALL_BLOCK_QUERIES = {
    "SAMPLE_CORRELATION": lambda star: correlation.best_correlated(
        star.facts, block_samples=3
    ),
    "SAMPLE_LABEL_CHECK": lambda star: label_check.check_labels(
        star.facts, star.samples, 400
    ),
    "GENE_COEXPRESSION": lambda star: coexpression.find_coexpressed_pairs(
        star.facts, block_genes=70
    ),
    "MEDIAN_POLISH": lambda star: polish.median_polish(star.facts, cells_per_task=1500),
}


def _make_facts_from_vectors(spark, samples: dict[str, list]):
    cells = [
        ("r", gene, name, n)
        for name, counts in samples.items()
        for gene, n in enumerate(counts)
    ]
    return facts(spark, cells)


@pytest.mark.parametrize("name", SMALL_BLOCK_QUERIES)
def test_results_do_not_depend_on_block_size(spark, small_tables, name):
    result = SMALL_BLOCK_QUERIES[name](Star.read(spark, small_tables))
    assert_matches_sql(result, getattr(expression_sql, name), small_tables)


def test_median_polish_when_one_gene_exceeds_cells_per_task(spark, small_tables):
    result = polish.median_polish(
        Star.read(spark, small_tables).facts, cells_per_task=2
    )
    assert_matches_sql(result, expression_sql.MEDIAN_POLISH, small_tables)


def test_correlation_with_low_variance_and_low_overlap_samples(spark):
    large_count = 10**6
    samples = {
        "a": [1, 2, 4, None, None],
        "flat where shared": [7, 7, 7, 900, 3],
        "nearly flat": [large_count, large_count + 1, large_count + 2, 0, None],
        "two shared": [5, 9, None, None, 1],
        "no reads": [0, 0, 0, 0, 0],
    }
    matches_df = correlation.best_correlated(_make_facts_from_vectors(spark, samples))
    (best_match,) = matches_df.where("sample_id = 'a'").collect()
    x, y = (np.array(samples[name][:3]) for name in ("a", "nearly flat"))
    expected = np.corrcoef(
        np.log2(1 + 1e6 * x / x.sum()), np.log2(1 + 1e6 * y / y.sum())
    )[0, 1]
    assert best_match[2:] == (1, "nearly flat", 3, pytest.approx(expected, abs=1e-9))


def test_correlation_with_duplicate_samples_matches_exhaustive_search(spark):
    samples = {f"copy{i}": [1, 5, 9, 2] for i in range(9)}
    samples |= {
        "copy1 doubled": [2, 10, 18, 4],
        "same total": [9, 5, 1, 2],
        "near": [1, 6, 9, 2],
    }
    facts_df = _make_facts_from_vectors(spark, samples)
    with duckdb.connect() as conn:
        conn.register("fact_expression", facts_df.toArrow())
        expected = conn.sql(expression_sql.SAMPLE_CORRELATION).to_arrow_table()
    assert_same_table(correlation.best_correlated(facts_df).toArrow(), expected)


def test_trimmed_mean_ranks_large_products_exactly(spark):
    # The products of the last two genes differ by one, so they would tie in double precision.
    large_count = 2**31
    y = np.array([1, 5, large_count, large_count - 1])
    r = np.array([1, 50, large_count, large_count + 1])
    facts_df = _make_facts_from_vectors(spark, {"y": y.tolist(), "r": r.tolist()})
    factors = rows_by_key(
        normalization.trimmed_mean_factors(facts_df, 0, 25), "sample_id"
    )

    untrimmed = [1, 3]
    weights = 1 / (1 / y - 1 / y.sum() + 1 / r - 1 / r.sum())
    expected = np.average(
        np.log2(y / y.sum() / (r / r.sum()))[untrimmed], weights=weights[untrimmed]
    )
    assert math.log2(factors["y"].raw_factor) == pytest.approx(expected, abs=1e-13)
    assert factors["y"].norm_factor * factors["r"].norm_factor == pytest.approx(1)


def test_welch_tests_match_numpy(spark):
    rng = np.random.default_rng(5)
    statuses = np.array(["control"] * 4 + ["fasted"] * 3 + ["single"])
    counts = rng.poisson(rng.gamma(3, 40, (8, 30)))
    counts[4:7, :5] *= 9
    counts[:, -1] = 0
    cells = [("r", g, f"s{s}", int(n)) for (s, g), n in np.ndenumerate(counts)]
    cells += [
        ("r", 0, "s0", -5),
        ("r", None, "s0", 9),
        ("r", 1, "s1", 0),
        ("r", 1, "unlabelled", 4),
    ]
    labels = [
        ("r", f"s{s}", "f", "glial", status, None) for s, status in enumerate(statuses)
    ]
    labels += [
        ("r", "s0", "f", "glial", "treated", None),
        ("r", "s1", "f", None, "a", None),
    ]
    result = differential.run_welch_tests(
        facts(spark, cells), table(spark, "dim_sample", labels)
    )
    result = result.orderBy("gene_id").toPandas()

    log_cpm = np.log2(1 + 1e6 * counts / counts.sum(axis=1, keepdims=True))[:, :-1]
    fasted = log_cpm[statuses == "fasted"]
    control = log_cpm[statuses == "control"]
    va = fasted.var(axis=0, ddof=1) / 3
    vb = control.var(axis=0, ddof=1) / 4
    log2_fc = fasted.mean(axis=0) - control.mean(axis=0)
    p = student_t_two_sided_p(
        log2_fc / np.sqrt(va + vb), (va + vb) ** 2 / (va**2 / 2 + vb**2 / 3)
    )
    q = [min(p_j * len(p) / (p <= p_j).sum() for p_j in p[p >= p_i]) for p_i in p]

    assert set(zip(result.status, result.n_status, result.n_control)) == {
        ("fasted", 3, 4)
    }
    for column, expected in (
        ("log2_fold_change", [*log2_fc, 0]),
        ("p_value", [*p, np.nan]),
        ("q_value", [*q, np.nan]),
    ):
        np.testing.assert_allclose(result[column], expected, rtol=1e-9)


@pytest.fixture(scope="module")
def all_facts(spark, tables):
    edge_case_rows = [
        ("odd", None, "s", 1),
        ("odd", 1, None, None),
        ("odd", 1, "s", -1),
        *[("odd", 2, "s", 3)] * 2,
    ]
    facts_df = Star.read(spark, tables).facts.unionByName(facts(spark, edge_case_rows))
    return facts_df, facts_df.toArrow().to_pandas(types_mapper=pd.ArrowDtype)


def test_profile_distinct_counts_are_within_tolerance(all_facts):
    facts_df, facts_pdf = all_facts
    keys = {
        "runs": ["run_id"],
        "genes": ["gene_id"],
        "samples": list(SAMPLE_KEY),
        "fact_keys": list(CELL_KEY),
    }
    months = facts_pdf.written_at.dt.strftime("%Y-%m-01")
    profile = profiling.warehouse_profile(facts_df).collect()
    assert len(profile) == months.nunique() + 1
    for row in profile:
        subset = (
            facts_pdf
            if row.month_start is None
            else facts_pdf[months == str(row.month_start)]
        )
        assert row.fact_rows == len(subset)
        for name, key in keys.items():
            assert row[name] == pytest.approx(
                len(subset[key].dropna().drop_duplicates()), rel=0.02
            )


def test_quantiles_are_observed_values_within_rank_tolerance(all_facts):
    facts_df, facts_pdf = all_facts
    facts_pdf = facts_pdf.dropna(subset=["gene_id", "expression_value"]).query(
        "expression_value >= 0"
    )
    groups = {
        None: facts_pdf.expression_value,
        **dict(iter(facts_pdf.groupby("gene_id").expression_value)),
    }
    actual = rows_by_key(profiling.count_quantiles(facts_df.repartition(7)), "gene_id")
    assert set(actual) == set(groups)
    for gene, row in actual.items():
        values = groups[gene].to_numpy(int)
        assert row[1:4] == (len(values), values.min(), values.max())
        for quantile, value in zip((0.25, 0.5, 0.75, 0.99), row[4:]):
            assert value in values
            assert (values < value).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= value).sum() >= (quantile - 0.005) * len(values) - 1


def test_spot_check_sample_is_uniform_and_deterministic(all_facts):
    facts_df, facts_pdf = all_facts
    valid_pdf = facts_pdf.dropna(subset=[*CELL_KEY, "expression_value"]).query(
        "expression_value >= 0"
    )
    cells = valid_pdf.groupby(list(CELL_KEY), as_index=False).expression_value.max()
    cells["run_cells"] = cells.groupby("run_id").gene_id.transform("size")
    sampled = profiling.spot_check_sample(facts_df)
    assert sorted_rows(sampled) == sorted_rows(
        profiling.spot_check_sample(facts_df.repartition(5))
    )

    sampled = sampled.toArrow().to_pandas(types_mapper=pd.ArrowDtype)
    assert (
        sampled.groupby("run_id")
        .size()
        .equals(cells.groupby("run_id").size().clip(upper=20))
    )
    for sort_keys in (["gene_id", "sample_id"], ["sample_id", "gene_id"]):
        pct_rank = (
            cells.sort_values(sort_keys).groupby("run_id").cumcount() + 0.5
        ) / cells.run_cells
        matched = cells.assign(place=pct_rank).merge(sampled.drop_duplicates())
        assert len(matched) == len(sampled)
        assert abs(matched.place.mean() - 0.5) < 1.5 / math.sqrt(len(sampled))
