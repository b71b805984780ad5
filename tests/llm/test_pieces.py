"""Tests for tokenization against sentencepiece, with the default and alternative normalizers."""

import hashlib
import os
import struct
import subprocess
import sys
from functools import cache
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from exprlake.llm import queries
from exprlake.llm.piece_model import PieceModel
from exprlake.llm.pieces import DEFAULT_MODEL, PieceTokenizer
from exprlake.session import broadcast_model
from tests.llm.corpus import make_documents, make_numbered_documents, edge_case_texts

MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL)

FRAGMENTS = [*" \t\n\r\x00\x01▁aeéＡ①ﬁ㍿ｶﾞ΅　​가𒀀😀", "  ", "the", "<s>", "ＡＢ"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)


def _encode_proto_field(field_number: int, value: bytes | int) -> bytes:
    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


@cache
def _make_model_variant(
    rules: str, add_space: bool, squeeze: bool, suffix: bool
) -> tuple:
    """Override the model's normalizer and add a user-defined piece that must not be normalized."""
    charsmap_path = (
        Path(sentencepiece.__file__).parent / "package_data" / f"{rules}.bin"
    )
    spec = _encode_proto_field(2, charsmap_path.read_bytes() if rules else b"")
    spec += _encode_proto_field(3, add_space) + _encode_proto_field(4, squeeze)
    user_piece = _encode_proto_field(
        1, _encode_proto_field(1, "ＡＢ".encode()) + _encode_proto_field(3, 4)
    )
    model_proto = (
        MODEL
        + user_piece
        + _encode_proto_field(3, spec)
        + _encode_proto_field(2, _encode_proto_field(24, suffix))
    )
    return PieceModel(model_proto), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


def _assert_matches_sentencepiece(
    model: PieceModel, reference, texts: list[str]
) -> None:
    encoded = pa.table(model.encode(pa.array(texts), add_begin=False, add_end=False))
    for text, actual in zip(texts, encoded.to_pylist(), strict=True):
        expected = reference.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == expected["ids"]
        assert list(zip(actual["starts"], actual["ends"])) == expected["offsets"]


@pytest.mark.parametrize(
    "variant",
    [*product(["", "nmt_nfkc_cf"], [0, 1], [0, 1], [0]), ("nfkc", 1, 1, 1)],
    ids=str,
)
@settings(deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_and_byte_spans_match_sentencepiece(variant, texts):
    _assert_matches_sentencepiece(*_make_model_variant(*variant), texts)


@pytest.mark.parametrize("model_type", [1, 2])
def test_unknown_piece_spans_match_sentencepiece(model_type):
    vocabulary = [("<unk>", 2), ("▁", 1), ("a", 1), ("▁a", 1)]
    pieces = (
        _encode_proto_field(
            1, _encode_proto_field(1, text.encode()) + _encode_proto_field(3, kind)
        )
        for text, kind in vocabulary
    )
    model_proto = b"".join(pieces) + _encode_proto_field(
        2, _encode_proto_field(3, model_type)
    )
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    _assert_matches_sentencepiece(
        PieceModel(model_proto), reference, ["a xyé aa😀", "", "q"]
    )


def test_edge_case_texts_round_trip_with_contiguous_spans(spark):
    texts = edge_case_texts()
    tokenizer = PieceTokenizer(spark)
    encoded = tokenizer.encode(make_numbered_documents(spark, texts)).withColumn(
        "back", tokenizer.decode()
    )
    for text, row in zip(
        texts, encoded.orderBy("doc_id").toArrow().to_pylist(), strict=True
    ):
        assert row["ids"] == REFERENCE_TOKENIZER.encode(
            text or "", add_bos=True, add_eos=True
        )
        assert row["back"] == (text or "")
        assert row["starts"] == [0, *row["ends"][:-1]]
        assert row["ends"][-1] == len(row["back"].encode())
    assert tokenizer.encode(make_documents(spark, [(None, "a")] * 2)).count() == 2
    assert (
        tokenizer.encode(make_numbered_documents(spark, []))
        .select(tokenizer.decode())
        .count()
        == 0
    )


def test_round_trip_query_matches_sentencepiece(spark, tables):
    digests = {
        row.doc_id: row[1:] for row in queries.piece_round_trip(spark, tables).collect()
    }
    for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        ids = REFERENCE_TOKENIZER.encode(doc["text"] or "", add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected = (len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        assert digests[doc["doc_id"]] == expected


def test_broadcast_model_unpickles_without_package_installed(spark, tmp_path):
    model = broadcast_model(spark, PieceModel(MODEL))
    script = f"import pickle; pickle.load(open({model._path!r}, 'rb')).normalizer.normalize(b'a')"
    subprocess.run([sys.executable, "-I", "-c", script], cwd=tmp_path, check=True)
