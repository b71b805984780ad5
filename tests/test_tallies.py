"""Per-run metrics match plain Python counts, regardless of fact order and chunk size."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from exprlake import packing
from exprlake.operators.fact_tallies import compute_fact_metrics
from exprlake.operators.quality import run_tallies
from exprlake.sources.tables import Star
from tests.builders import at, rows_by_key, facts, sorted_rows, table


@pytest.mark.parametrize("chunk", [1, 7, 1000])
def test_metrics_with_null_and_duplicate_keys(spark, monkeypatch, chunk):
    monkeypatch.setattr(packing, "CHUNK_ROWS", chunk)
    choice = random.Random(chunk).choice
    run_ids = ["a", "b", None]
    gene_ids = [None, 1, 2, 3, 2**62, 2**62 + 1]
    sample_ids = [None, "", *"ABC"]
    fact_rows = [
        (
            choice(run_ids),
            choice(gene_ids),
            choice(sample_ids),
            choice([None, -1, 0, 5]),
        )
        for _ in range(150)
    ]
    genes = [(choice(run_ids), choice(gene_ids)) for _ in range(15)]
    samples = [(choice(run_ids), choice(sample_ids)) for _ in range(12)]
    star = Star(
        table(spark, "dim_run", [("a", "study", "1", "c", "s", at(0))]),
        table(spark, "dim_gene", [(*gene, 900) for gene in genes]),
        table(
            spark, "dim_sample", [(*sample, "f", "t", "s", "t.s") for sample in samples]
        ),
        facts(spark, fact_rows).repartition(3),
    )
    metrics_by_run = rows_by_key(run_tallies(star))
    assert set(metrics_by_run) == set(run_ids)
    for run_id, metrics in metrics_by_run.items():
        run_facts = [fact for fact in fact_rows if fact[0] == run_id]
        keys = [fact[:3] for fact in run_facts if None not in fact[:3]]
        expected = Counter(
            fact_rows=len(run_facts),
            keyed_facts=len(keys),
            distinct_keys=len(set(keys)),
            negative_facts=sum(fact[3] == -1 for fact in run_facts),
            null_rows=sum(
                None in row for row in fact_rows + genes + samples if row[0] == run_id
            ),
        )
        for key_index, dimension, dim_rows in (
            (1, "gene", genes),
            (2, "sample", samples),
        ):
            key_counts = Counter(
                key
                for dim_run_id, key in dim_rows
                if dim_run_id == run_id and key is not None
            )
            expected[f"{dimension}_links"] = sum(
                max(key_counts[fact[key_index]], 1) for fact in run_facts
            )
            expected[f"{dimension}_orphans"] = sum(
                fact[key_index] not in key_counts for fact in run_facts
            )
            expected["repeated_parents"] += key_counts.total() - len(key_counts)
        assert {name: metrics[name] for name in expected} == dict(expected)


def _make_single_run(spark, gene_ids: list, sample_ids: list[str]) -> Star:
    """Build a single run with one fact per gene and sample, spread over three partitions."""
    return Star(
        table(spark, "dim_run", [("a", "study", "1", "c", "s", at(0))]),
        table(spark, "dim_gene", [("a", gene_id, 900) for gene_id in gene_ids]),
        table(
            spark,
            "dim_sample",
            [("a", sample_id, "f", "t", "s", "t.s") for sample_id in sample_ids],
        ),
        facts(
            spark,
            [
                ("a", gene_id, sample_id, 5)
                for gene_id in gene_ids
                for sample_id in sample_ids
            ],
        ).repartition(3),
    )


def test_large_run_is_split_into_partial_aggregates(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_ROWS", 100)
    partials = compute_fact_metrics(
        _make_single_run(spark, [*range(9), 0], [f"S{n}" for n in range(400)])
    ).toPandas()
    assert partials.fact_rows.sum() == 4000 and partials.fact_rows.max() < 800
    assert (partials.distinct_keys.sum(), partials.repeated_parents.sum()) == (3600, 1)
    assert (partials.gene_links.sum(), partials.gene_orphans.sum()) == (4800, 0)


@pytest.mark.parametrize(
    "sizes", [[], [("a", None)], [("a", 10**7), ("a", 10**8), ("b", 10**7)]]
)
def test_incorrect_size_hints_do_not_affect_metrics(spark, sizes):
    star = _make_single_run(spark, [1, 2, 2, None], ["A", "B", "B", None])
    star_with_sizes = replace(
        star, sizes=table(spark, "run_id string, expression_rows long", sizes)
    )
    assert sorted_rows(run_tallies(star_with_sizes)) == sorted_rows(run_tallies(star))


def test_invalid_dimension_rows_are_counted_once_when_run_is_split(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK_ROWS", 1)
    genes_df = table(
        spark, "dim_gene", [("a", 1, 0), ("a", 1, None), *2 * [("a", None, -5)]]
    )
    star = replace(
        _make_single_run(spark, [1, 2, 3], ["A", "B", "B", "C", None]), genes=genes_df
    )
    expected = {"gene_rows": 4, "null_gene_ids": 2, "non_positive_lengths": 3}
    expected |= {
        "sample_rows": 5,
        "incomplete_samples": 1,
        "null_rows": 7,
        "repeated_parents": 2,
    }
    assert run_tallies(star).select(*expected).first().asDict() == expected
