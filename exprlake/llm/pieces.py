"""SentencePiece encoding with source offsets, and decoding."""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exprlake.llm.piece_model import PieceModel
from exprlake.llm.words import (
    with_small_arrow_batches,
    sanitize_text,
    rebatch_by_text_size,
)
from exprlake.session import broadcast_model

DEFAULT_MODEL = "piece_bpe_32k.model"

_ENCODED_SCHEMA = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
_ROUND_TRIP_SCHEMA = f"{_ENCODED_SCHEMA}, packed binary, decoded string"


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    return pa.array(
        (np.asarray(row.values, "<u4").tobytes() for row in ids), pa.binary()
    )


class PieceTokenizer:
    """A SentencePiece tokenizer whose model is read once on the driver and broadcast.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the ``$TOKENIZER_DIR`` directory. Neither
    encoding nor decoding triggers a shuffle.
    """

    def __init__(
        self, spark: SparkSession, model_path: str | os.PathLike | None = None
    ):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        self._model = broadcast_model(spark, PieceModel(path.read_bytes()))

    def encode(
        self, docs: DataFrame, add_begin: bool = True, add_end: bool = True
    ) -> DataFrame:
        """Tokenize each row's full ``text``, returning ``doc_id``, piece ``ids`` and their spans.

        Piece ``i`` covers bytes ``starts[i]`` up to ``ends[i]`` of the original UTF-8 text. Spans
        are ordered and never overlap. They are empty for the BOS and EOS ids, for the space added
        by the model, and for all but the last piece produced from a single character.

        Null text is treated as empty and yields only the BOS and EOS ids (if the model has them).
        Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
        """
        return self._map(docs, add_begin, add_end, decode=False)

    def round_trip(
        self, docs: DataFrame, add_begin: bool = True, add_end: bool = True
    ) -> DataFrame:
        """Like :meth:`encode`, but also decode the ids into a ``decoded`` column in the same pass.

        ``packed`` holds the ids as little-endian 32-bit integers, the format training jobs read.
        """
        return self._map(docs, add_begin, add_end, decode=True)

    def _map(
        self, docs: DataFrame, add_begin: bool, add_end: bool, decode: bool
    ) -> DataFrame:
        model = self._model

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_text_size(batches):
                columns = model.value.encode(batch["text"], add_begin, add_end)
                if decode:
                    ids = columns["ids"]
                    columns |= {
                        "packed": _pack_ids(ids),
                        "decoded": model.value.decode(ids),
                    }
                yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

        texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        schema = _ROUND_TRIP_SCHEMA if decode else _ENCODED_SCHEMA
        return with_small_arrow_batches(texts).mapInArrow(encode_batches, schema)

    def decode(self, ids: Column | str = "ids") -> Column:
        """Decode a column of piece ids to text, preserving nulls."""
        model = self._model

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return model.value.decode(id_lists)

        return F.arrow_udf(decode_batch, "string")(ids)
