"""Tests for line deduplication, cuckoo filters and incremental index updates."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from exprlake.llm import cuckoo, queries, queries_sql
from exprlake.llm.cuckoo import CuckooFilter
from exprlake.llm.line_dedup import (
    LineIndex,
    deduplicate_lines,
    restore_lines,
    drop_repeated_lines,
)
from tests.builders import sorted_rows
from tests.llm.corpus import ascii_lower, make_documents, edge_case_texts, generate_text

FOOTER = "All rights réserved 😀"


def brute_force(rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)

    def should_keep(doc_id: int | None, line: str) -> bool:
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    deduplicated = (
        (n, "\n".join(x for x in (text or "").split("\n") if should_keep(n, x)))
        for n, text in rows
    )
    return sorted(deduplicated, key=repr)


def test_deduplicates_and_restores_edge_case_rows(spark, either_join):
    rows = [(100 + n, text) for n, text in enumerate(edge_case_texts() * 3)]
    variants = f"{FOOTER[:19]}\n{FOOTER[:20]}\n\n \t{FOOTER}\r\n{FOOTER}"
    rows += [(n, variants) for n in (1, 2, 2, None)]
    rows += [(0, FOOTER.replace("All", "ALL")), (-1, FOOTER.upper()), (1, "other")]
    rows += [(7, generate_text(7))] * 3 + [(8, generate_text(7))]
    docs = make_documents(spark, rows)
    result = deduplicate_lines(docs).cache()
    assert sorted_rows(result, "doc_id", "text") == brute_force(rows)
    originals = sorted(((n, text or "") for n, text in rows), key=repr)
    assert sorted_rows(result.select("doc_id", restore_lines())) == originals

    cleaned = drop_repeated_lines(docs)
    assert (
        cleaned.columns == docs.columns and cleaned.where(F.isnull("text")).count() == 3
    )
    assert sorted_rows(cleaned.select("doc_id", "text").fillna("")) == brute_force(rows)


def test_incremental_updates_match_full_rebuild(spark, out, monkeypatch, either_join):
    monkeypatch.setattr(cuckoo, "MAX_BUCKETS", 8)
    rng = random.Random(0)
    line_pool = [generate_text(n, 8) for n in range(120)]
    rows = [(n, "\n".join(rng.choices(line_pool, k=6))) for n in range(90)]

    def assert_index_matches(index: LineIndex, indexed_rows: list[tuple]) -> None:
        result = index.deduplicate(make_documents(spark, indexed_rows))
        assert sorted_rows(result, "doc_id", "text") == brute_force(indexed_rows)
        assert index.repeated.size == index.counts.where("n_documents >= 3").count()

    initial_index = LineIndex.of(make_documents(spark, rows[:20]))
    updated_index = initial_index.insert(make_documents(spark, rows[10:]))
    assert updated_index.repeated.shards > initial_index.repeated.shards
    updated_index.save(out)
    updated_index = LineIndex.load(spark, out)
    assert_index_matches(updated_index, rows)

    upserts = [(89, line_pool[0]), (90, line_pool[0])]
    assert_index_matches(
        updated_index.insert(make_documents(spark, upserts)), rows[:89] + upserts
    )
    reverted_index = updated_index.delete(
        make_documents(spark, [*rows[20:], (999, "unknown")])
    )
    assert_index_matches(reverted_index, rows[:20])
    assert sorted_rows(reverted_index.counts) == sorted_rows(initial_index.counts)


@pytest.mark.parametrize("load", [0.5, 0.95, 1.1])
def test_cuckoo_filter_removes_only_deleted_hashes(load):
    rng = np.random.default_rng(0)
    hashes, absent_hashes = (
        rng.integers(-(2**63), 2**63, n) for n in (int(4096 * load), 100_000)
    )
    hashes[1] = hashes[0]
    cuckoo_filter = CuckooFilter(1024)
    cuckoo_filter.insert(hashes)
    cuckoo_filter = CuckooFilter(1024, cuckoo_filter.to_bytes())
    assert (
        cuckoo_filter.contains(hashes).all()
        and cuckoo_filter.contains(absent_hashes).mean() < 0.0005
    )
    cuckoo_filter.delete(hashes[::2])
    assert (
        cuckoo_filter.contains(hashes[1::2]).all()
        and cuckoo_filter.contains(hashes[::2]).mean() < 0.005
    )
    cuckoo_filter.delete(hashes[1::2])
    assert cuckoo_filter.to_bytes() == CuckooFilter(1024).to_bytes()


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_documents(spark, [])).count() == 0


def test_repeated_lines_query_matches_sql(spark, tables, assert_matches_sql):
    assert_matches_sql(
        queries.repeated_lines(spark, tables), queries_sql.REPEATED_LINES
    )
