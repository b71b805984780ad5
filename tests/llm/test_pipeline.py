"""End-to-end pipeline tests on a corpus with one case designed to exercise each stage."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from exprlake.llm.pieces import PieceTokenizer
from exprlake.llm.tables import SCHEMAS
from exprlake.session import write_through
from tests.builders import arrow_table, rows_by_key, sorted_rows
from tests.llm.corpus import make_documents, edge_case_texts, generate_text


def test_every_stage_takes_effect(spark, tmp_path):
    footer = generate_text(99, 10)
    single_line = generate_text(50, 200).replace("\n", " ")
    texts = {n: f"{generate_text(n)}\n{footer}" for n in range(6)}
    texts |= {10: single_line, 11: single_line + " edited", 20: "too short", 21: None}
    rows = [
        (n, text, "en", "a" if n < 10 else "b", len(text or ""))
        for n, text in texts.items()
    ]
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = write_through(stage(spark, docs, str(tmp_path)))
        outputs[name] = rows_by_key(docs, "doc_id")
    assert (
        set(outputs["quality_rules"])
        == set(outputs["line_dedup"])
        == {*range(6), 10, 11}
    )
    assert [n for n, row in outputs["line_dedup"].items() if footer in row.text] == [5]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"].values())
    assert set(outputs["near_duplicates"]) == {*range(6), 10}

    encoded = corpus_pipeline.run(spark, str(tmp_path))
    decoded = sorted_rows(encoded.select("doc_id", PieceTokenizer(spark).decode()))
    assert all(text == outputs["near_duplicates"][n].text for n, text in decoded)
    assert decoded.count((10, single_line)) == 2 and len(decoded) == 5


def test_mixing_excludes_documents_emptied_by_line_dedup(spark):
    docs = make_documents(spark, [(n, generate_text(1)) for n in range(4)]).selectExpr(
        "*", "0L AS n_chars"
    )
    deduplicated = write_through(corpus_pipeline.line_dedup(spark, docs, ""))
    assert deduplicated.where("text = ''").count() == 3
    mixed = corpus_pipeline.mix_sources(spark, deduplicated, "")
    assert sorted_rows(mixed, "doc_id", "text") == [(3, generate_text(1))]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
@pytest.mark.parametrize(
    "texts", [[], edge_case_texts()[:-1] * 2], ids=["empty", "odd"]
)
def test_stages_handle_empty_and_edge_case_input(spark, name, texts):
    docs = make_documents(spark, [(None, text, None, None) for text in texts])
    docs = docs.selectExpr("*", "bigint(NULL) AS n_chars")
    result = write_through(dict(corpus_pipeline.STAGES)[name](spark, docs, ""))
    assert result.count() <= len(texts)
    assert name == "encode_pieces" or result.dtypes == docs.dtypes
