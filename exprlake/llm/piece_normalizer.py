"""SentencePiece text normalisation that tracks the source offset of every output byte."""

import re
from dataclasses import dataclass

import numpy as np

from exprlake.llm.words import expand_ranges

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that are not continuation bytes."""
    return (data & 0xC0) != 0x80


class CharacterMap:
    """A model's precompiled normalisation rules.

    The binary format is the byte length of a double-array trie, followed by its 32-bit units and
    the null-terminated replacement strings. A unit holds a label (bits 0 to 7), an end-of-rule flag
    (bit 8) and the offset of its children (from bit 10, shifted by 8 more if bit 9 is set). A unit
    with bit 31 set holds the position of a replacement.
    """

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._offsets = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_matches(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorised longest-prefix search of the trie from every offset in ``starts``.

        Returns the length of the longest matching rule at each offset (0 if none), and the position
        and length of its replacement.
        """
        match_lengths, positions = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        nodes = np.full(len(starts), self._offsets[0])
        data, depth = np.append(data, np.uint8(0)), 0
        while len(active):
            label = data[starts[active] + depth]
            nodes, depth = nodes ^ label, depth + 1
            has_transition = (self._labels[nodes] == label) & (label != 0)
            active = active[has_transition]
            nodes = nodes[has_transition]
            is_terminal = self._ends_rule[nodes]
            nodes = nodes ^ self._offsets[nodes]
            match_lengths[active[is_terminal]] = depth
            positions[active[is_terminal]] = self._values[nodes[is_terminal]]
        ends = self._terminators[np.searchsorted(self._terminators, positions)]
        return match_lengths, positions, ends - positions


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of the non-overlapping matches, selected greedily from left to right."""
    is_selected = np.ones(len(starts), bool)
    overlapping = np.flatnonzero(ends[:-1] > starts[1:])
    for match, next_match in zip(
        overlapping.tolist(), np.searchsorted(starts, ends[overlapping])
    ):
        if is_selected[match]:
            is_selected[match + 1 : next_match] = False
    return is_selected


def _remove_extra_spaces(
    data: np.ndarray, source_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip leading spaces from each replacement that starts the text or follows a space."""
    index = np.arange(len(data))
    replacement_start = np.maximum.accumulate(
        np.where(np.diff(source_offsets, prepend=-1) > 0, index, 0)
    )
    space_run_start = np.maximum.accumulate(np.where(data != _SPACE, index + 1, 0))
    keep_mask = (space_run_start >= replacement_start) & (space_run_start > 0)
    return data[keep_mask], source_offsets[keep_mask]


@dataclass(frozen=True)
class Normalizer:
    """A model's normalisation settings. ``protected`` symbols pass through unchanged."""

    rules: CharacterMap | None
    protected: tuple[bytes, ...] = ()
    add_space: bool = True
    space_as_suffix: bool = False
    remove_extra_spaces: bool = True
    mark_spaces: bool = True

    def _rewrite(self, text: bytes) -> tuple[np.ndarray, np.ndarray, int | None]:
        """Apply the longest matching rule at each position.

        Returns the rewritten bytes, the source offset of each, and the offset of the first match
        that is not replaced by a single space (``None`` if there is none).
        """
        data = np.frombuffer(text, np.uint8)
        starts = np.flatnonzero(is_char_start(data))
        input_lengths = np.diff(starts, append=len(data))
        if self.rules is None:
            content_start = len(text) - len(text.lstrip(b" "))
            source_offsets = (
                starts if len(starts) == len(data) else np.repeat(starts, input_lengths)
            )
            return (
                data,
                source_offsets,
                content_start if content_start < len(text) else None,
            )

        match_lengths, positions, output_lengths = self.rules.longest_matches(
            data, starts
        )
        input_lengths = np.where(match_lengths > 0, match_lengths, input_lengths)
        for symbol in sorted(self.protected, key=len):
            symbol_offsets = [
                match.start()
                for match in re.finditer(b"(?=%s)" % re.escape(symbol), text)
            ]
            char_indices = np.searchsorted(starts, symbol_offsets)
            match_lengths[char_indices], input_lengths[char_indices] = 0, len(symbol)
        is_selected = _select_leftmost_matches(starts, starts + input_lengths)
        positions = np.where(match_lengths > 0, len(data) + positions, starts)[
            is_selected
        ]
        output_lengths = np.where(match_lengths > 0, output_lengths, input_lengths)[
            is_selected
        ]
        buffer = np.concatenate([data, self.rules.replacements])
        non_space_starts = starts[is_selected][
            (output_lengths != 1) | (buffer[positions] != _SPACE)
        ]
        source_offsets = np.repeat(starts[is_selected], output_lengths)
        return (
            buffer[expand_ranges(positions, output_lengths)],
            source_offsets,
            non_space_starts[0] if len(non_space_starts) else None,
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalise valid UTF-8, mapping each output byte and the end to an offset in ``text``."""
        data, source_offsets, content_start = self._rewrite(text)
        if not text or (self.remove_extra_spaces and content_start is None):
            return b"", np.zeros(1, np.int64)
        if self.remove_extra_spaces:
            data, source_offsets = _remove_extra_spaces(data, source_offsets)

        space = SPACE_MARK if self.mark_spaces else b" "
        prefix = space if self.add_space and not self.space_as_suffix else b""
        normalized = prefix + data.tobytes().replace(b" ", space)
        alignment = np.concatenate(
            [
                np.full(len(prefix), content_start if self.remove_extra_spaces else 0),
                np.repeat(source_offsets, np.where(data == _SPACE, len(space), 1)),
                [len(text)],
            ]
        )
        end = len(normalized)
        while self.remove_extra_spaces and normalized.endswith(space, 0, end):
            end -= len(space)
        suffix = space if self.add_space and self.space_as_suffix else b""
        suffix_alignment = np.full(len(suffix) + 1, alignment[end])
        return normalized[:end] + suffix, np.concatenate(
            [alignment[:end], suffix_alignment]
        )
