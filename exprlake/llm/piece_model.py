"""A SentencePiece encoder that tracks the source span of every piece.

This module handles normalisation and alignment. Segmenting normalised words into pieces, and
decoding, are delegated to the ``sentencepiece`` library.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from exprlake.functions.arrays import flatten_lists
from exprlake.llm.piece_normalizer import SPACE_MARK, CharacterMap, Normalizer
from exprlake.llm.words import to_list_array, lengths_to_offsets

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_TYPE = 1, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_ADD_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL = 2
_USER_DEFINED_PIECE = 4
_BYTE_PIECE = 6

# Appending this serialised normaliser spec to a model overrides the model's own. It sets an empty
# character map and disables both the dummy prefix space and extra whitespace removal.
_NO_NORMALIZATION = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = message[position]
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        position = position + 1
        if byte < 0x80:
            return value, position


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            fixed_size = {1: 8, 5: 4}.get(tag & 7)
            length, start = (
                (fixed_size, position)
                if fixed_size
                else _read_varint(message, position)
            )
            value = message[start : start + length]
            position = start + length
        yield tag >> 3, value


class PieceModel:
    """A parsed ``.model`` file that encodes and decodes batches of texts."""

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self._segmenter = SentencePieceProcessor(
            model_proto=content + _NO_NORMALIZATION
        )
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        texts, types = (
            [piece.get(key) for piece in pieces] for key in (_PIECE_TEXT, _PIECE_TYPE)
        )
        self.normalizer = Normalizer(
            rules=(
                CharacterMap(normalizer_spec[_CHARACTER_MAP])
                if normalizer_spec.get(_CHARACTER_MAP)
                else None
            ),
            protected=tuple(
                t
                for t, piece_type in zip(texts, types)
                if piece_type == _USER_DEFINED_PIECE
            ),
            add_space=bool(normalizer_spec.get(_ADD_SPACE, True)),
            space_as_suffix=bool(trainer_spec.get(_SPACE_AS_SUFFIX)),
            remove_extra_spaces=bool(normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)),
            mark_spaces=bool(normalizer_spec.get(_MARK_SPACES, True)),
        )
        self._widths = np.where(
            np.array(types) == _BYTE_PIECE, 1, list(map(len, texts))
        )
        # If no BPE merge can cross a word boundary, each distinct word is segmented only once.
        self._words_are_independent = (
            trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL
            and SPACE_MARK in texts
            and not any("▁" in text.decode().lstrip("▁") for text in texts)
        )

    def _segments(self, normalized: bytes, text_offsets: np.ndarray) -> pa.Array:
        """Split concatenated normalised texts at boundaries that no piece can span."""
        is_boundary = np.zeros(len(normalized) + 1, bool)
        is_boundary[text_offsets] = True
        if self._words_are_independent:
            data = np.frombuffer(normalized, np.uint8)
            marks = np.flatnonzero(data == SPACE_MARK[0])
            marks = marks[
                (data[marks + 1] == SPACE_MARK[1]) & (data[marks + 2] == SPACE_MARK[2])
            ]
            is_boundary[marks[np.diff(marks, prepend=-1) != len(SPACE_MARK)]] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(normalized)]
        return pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)

    def _pieces(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each piece and its length in normalised bytes."""
        dict_encoded = pc.dictionary_encode(segments)
        unique_segments = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        ids = (
            self._segmenter.encode(unique_segments, num_threads=1)
            if unique_segments
            else []
        )
        ids = pa.array(ids, pa.list_(pa.int32()))
        widths = self._widths[flatten_lists(ids)]
        if (is_unknown := flatten_lists(ids) == self._segmenter.unk_id()).any():
            surface_forms = self._segmenter.encode(
                unique_segments, out_type=str, num_threads=1
            )
            surface_forms = pa.array(surface_forms, pa.list_(pa.binary())).flatten()
            widths = np.where(
                is_unknown, np.asarray(pc.binary_length(surface_forms)), widths
            )
        widths = pa.ListArray.from_arrays(ids.offsets, widths)
        return flatten_lists(ids.take(dict_encoded.indices)), flatten_lists(
            widths.take(dict_encoded.indices)
        )

    def encode(
        self, texts: pa.Array, add_begin: bool, add_end: bool
    ) -> dict[str, pa.ListArray]:
        """Encode non-null texts as piece ``ids`` with byte offsets ``starts`` and ``ends``."""
        raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        normalized_texts, alignments = zip(*map(self.normalizer.normalize, raw_texts))
        text_offsets = lengths_to_offsets(
            [len(normalized) for normalized in normalized_texts]
        )
        ids, widths = self._pieces(
            self._segments(b"".join(normalized_texts), text_offsets)
        )

        piece_offsets = lengths_to_offsets(widths)
        counts = np.diff(np.searchsorted(piece_offsets, text_offsets))
        # Each alignment has one more entry than its text has bytes, so shift by the text's index.
        positions = piece_offsets[:-1] + np.repeat(np.arange(len(texts)), counts)
        alignment = np.concatenate(alignments, dtype=np.int32)
        columns = {
            "ids": ids,
            "starts": alignment[positions],
            "ends": alignment[positions + widths],
        }

        byte_lengths = np.asarray(pc.binary_length(texts))
        control_tokens = (
            (add_begin, self._processor.bos_id(), slice(None, -1), 0),
            (add_end, self._processor.eos_id(), slice(1, None), byte_lengths),
        )
        for is_enabled, control_id, boundary_slice, offset in control_tokens:
            if is_enabled and control_id >= 0:
                control_values = {"ids": control_id, "starts": offset, "ends": offset}
                insert_at, counts = (
                    lengths_to_offsets(counts)[boundary_slice],
                    counts + 1,
                )
                columns = {
                    name: np.insert(columns[name], insert_at, control_values[name])
                    for name in columns
                }
        return {name: to_list_array(values, counts) for name, values in columns.items()}

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text, preserving nulls."""
        texts = (
            self._processor.decode(np.asarray(x.values)) if x.is_valid else None
            for x in ids
        )
        return pa.array(texts, pa.string())
