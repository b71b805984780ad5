"""Tests for column expressions: numbers, labels, timestamps, JSON and p-values."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from exprlake.functions import labels, times
from exprlake.functions.json_text import is_json_object
from exprlake.functions.numbers import exact_sum, with_parsed_number
from exprlake.functions.significance import student_t_two_sided_p, with_q_value
from exprlake.sources.documents import scan_manifests
from tests.brute_force import is_whole_number, number
from tests.builders import at, rows_by_key, sorted_rows, table

EDGE_CASE_NUMBERS = [
    *(
        "007",
        "+7",
        ".5",
        "5.",
        "4.0",
        "2.5E2",
        "250",
        " 12 ",
        "1e+05",
        "-0",
        "0e999",
        "-0.0e-3",
    ),
    *(
        "1e-30",
        "-1e-400",
        "10e-31",
        "0.99999999999999999999999",
        "9007199254740993",
        "101.10",
    ),
    *(
        "9223372036854775807.5",
        "9223372036854775808",
        "-9223372036854775808",
        "1e19",
        "9.2e18",
    ),
    *(
        "0000000000000000000000001",
        "inf",
        "1,204",
        "5d",
        "0x1F",
        "1e",
        ".",
        "-",
        " ",
        "1 2",
        "7\n",
    ),
    *("7\r", "\t7", "٣", "--1", "1e2.5", "", None),
]


def test_parses_numbers_without_precision_loss(spark):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices("0001129.e+- ", k=rng.randint(1, 5))) for _ in range(20_000)
    )
    texts_df = table(
        spark, "text string", [(text,) for text in {*EDGE_CASE_NUMBERS, *random_texts}]
    )
    canonical_pairs = set()
    for text, parsed in with_parsed_number(texts_df, "text", "read").collect():
        exact = number(text)
        expected = (
            (None, None) if exact is None else (int(exact), (exact > 0) - (exact < 0))
        )
        assert (parsed.value, parsed.sign, parsed.whole) == (
            *expected,
            is_whole_number(text),
        ), text
        canonical_pairs.add((exact, parsed.exact))
    assert (None, None) in canonical_pairs
    assert (
        len(canonical_pairs)
        == len(dict(canonical_pairs))
        == len({text for _, text in canonical_pairs})
    )


def test_huge_exponents_do_not_overflow(spark):
    texts_df = table(spark, "text string", [("1e" + "9" * 400,), ("1e-" + "9" * 400,)])
    parsed_df = with_parsed_number(texts_df, "text", "n")
    assert sorted_rows(parsed_df, "n.value", "n.sign", "n.whole") == [
        (0, 1, False),
        (None, None, False),
    ]


def test_exact_sum_is_null_only_when_final_total_overflows(spark):
    max_long = 2**63 - 1
    values = [
        ("back", max_long),
        ("back", max_long),
        ("back", -max_long),
        ("over", max_long),
        ("over", 1),
    ]
    sums_df = (
        table(spark, "key string, n long", values).groupBy("key").agg(exact_sum("n"))
    )
    assert sorted_rows(sums_df) == [("back", max_long), ("over", None)]


@pytest.mark.parametrize(
    ("library", "sample", "flowcell"),
    [
        ("AB1-C-D_FC7_ACGT_L002_R1", "AB1.C.D", "FC7"),
        (" a-b ", " a.b ", None),
        ("_x_y_z", "", None),
        ("s____", "s", ""),
    ],
)
def test_parses_sample_id_and_flowcell_from_library_name(
    spark, library, sample, flowcell
):
    name_col = F.lit(library)
    parsed_df = spark.range(1).select(
        labels.parse_sample_id(name_col), labels.parse_flowcell(name_col)
    )
    assert sorted_rows(parsed_df) == [(sample, flowcell)]


def test_time_functions_use_utc_regardless_of_session_time_zone(spark):
    timestamps_df = table(
        spark, "t timestamp", [(at(0.75),), (at(48).replace(microsecond=120),)]
    )
    result = timestamps_df.select(
        times.format_utc("t").alias("text"),
        times.utc_period_start("t", "week").cast("string").alias("week"),
        times.utc_period_start("t", "month").cast("string").alias("month"),
        times.utc_hour_start("t"),
    )
    assert sorted_rows(result) == [
        ("2025-03-01 00:45:00", "2025-02-24", "2025-03-01", at(0)),
        ("2025-03-03 00:00:00.000120", "2025-03-03", "2025-03-01", at(48)),
    ]


def test_is_json_object_accepts_only_a_single_complete_object(spark):
    # Synthetic, intentionally invalid documents.
    invalid = [
        '{"a": 1',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "[{}]",
        "null",
        "7",
        "",
        "{'a': 1}",
        None,
    ]
    valid = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_end": {"x": "]"}}',
    ]
    bodies_df = table(spark, "body string", [(body,) for body in invalid + valid])
    actual = dict(sorted_rows(bodies_df.select("body", is_json_object("body"))))
    assert actual == {body: body in valid for body in invalid + valid}


def test_manifest_fields_with_wrong_type_or_format_are_null(spark):
    wrong_type = '{"retrieved_at":"2025-03-01T02:30:00+02:30", "sources":{"counts":5}, "dataset":" D "}'
    no_offset = (
        '{"retrieved_at": "2025-03-01T00:00:00", "sources": {"samples": {"bytes": 9}}}'
    )
    manifests_df = table(
        spark,
        "manifests",
        [("odd", wrong_type), ("local", no_offset), ("cut", wrong_type[:-1])],
    )
    columns = (
        "run_id",
        "readable",
        "dataset",
        "retrieved_at",
        "counts_bytes",
        "samples_bytes",
    )
    assert sorted_rows(scan_manifests(manifests_df), *columns) == [
        ("cut", False, None, None, None, None),
        ("local", True, None, None, None, 9),
        ("odd", True, " D ", at(0), None, None),
    ]


@settings(deadline=None, database=None)
@given(st.floats(-1e6, 1e6))
def test_student_t_p_values_match_closed_forms(t):
    root = math.sqrt(2 + t * t)
    expected = [2 / math.pi * math.atan2(1, abs(t)), 2 / (root * (root + abs(t)))]
    assert student_t_two_sided_p(np.full(2, t), np.array([1.0, 2.0])) == pytest.approx(
        expected, rel=1e-11, abs=0
    )


@pytest.mark.parametrize("freedom", [3.7, 29.2, 4000.0, 1e7, 1e12])
def test_student_t_p_values_match_numerical_integration(freedom):
    # With t = sqrt(freedom) * tan(angle), the density is proportional to a power of the cosine.
    def integrate_tail(t: float) -> float:
        max_angle = min(math.pi / 2 - 1e-7, 40 / math.sqrt(freedom))
        angles = np.linspace(math.atan(t / math.sqrt(freedom)), max_angle, 2_000_001)
        return np.trapezoid(
            np.exp((freedom - 1) / 2 * np.log1p(-np.sin(angles) ** 2)), angles
        )

    t_stats = np.array([0.0, 0.3, 1.7, 1.8, 9.0])
    expected = [integrate_tail(t) / integrate_tail(0) for t in t_stats]
    assert student_t_two_sided_p(t_stats, np.full(5, freedom)) == pytest.approx(
        expected, rel=1e-6, abs=0
    )


def test_q_values_are_monotonic_and_equal_for_ties(spark):
    p_values = [0.01, 0.04, 0.04, 0.045, 0.9, None]
    tests_df = table(spark, "test int, p_value double", list(enumerate(p_values)))
    adjusted = rows_by_key(
        with_q_value(tests_df.withColumn("run_id", F.lit("r")), ["run_id"]), "test"
    )
    expected = [0.05, 0.05625, 0.05625, 0.05625, 0.9, None]
    assert [adjusted[test_id].q_value for test_id in range(6)] == pytest.approx(
        expected
    )
