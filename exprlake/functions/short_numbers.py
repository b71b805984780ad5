"""Executor-side varint encoding and decoding for lists of longs.

Each byte holds seven data bits and uses its sign bit as the continuation flag. Lists marked
``ascending`` must have any nulls last and are delta-encoded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_VARINT_LIMITS = np.array([128**num_bytes for num_bytes in range(1, 10)], np.uint64)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return np.append(0, np.cumsum(np.asarray(pc.list_value_length(lists).fill_null(0))))


def _bit_shifts(byte_offsets: np.ndarray) -> np.ndarray:
    """Return the bit shift of each byte within its varint."""
    return 7 * (
        np.arange(byte_offsets[-1])
        - np.repeat(byte_offsets[:-1], np.diff(byte_offsets))
    ).astype(np.uint64)


def encode_varints(lists: pa.ListArray, ascending: bool) -> pa.ListArray:
    """Encode lists of longs as lists of varint bytes."""
    values = lists.flatten()
    offsets = _list_offsets(lists)
    unsigned = np.array(values.fill_null(0)).view(np.uint64)
    is_null = np.asarray(values.is_null())
    if ascending:
        previous = np.append(np.uint64(0), unsigned)
        previous[offsets] = 0
        unsigned = (unsigned - previous[:-1]) * ~is_null
    byte_counts = 1 + np.searchsorted(_VARINT_LIMITS, unsigned, side="right")
    byte_offsets = np.append(0, np.cumsum(byte_counts))
    varint_bytes = (
        np.repeat(unsigned, byte_counts) >> _bit_shifts(byte_offsets)
    ).astype(np.uint8) | 128
    varint_bytes[byte_offsets[1:] - 1] &= 127
    encoded = pa.array(varint_bytes.view(np.int8), mask=np.repeat(is_null, byte_counts))
    return pa.ListArray.from_arrays(
        byte_offsets[offsets], encoded, mask=lists.is_null()
    )


def decode_varints(lists: pa.ListArray, ascending: bool) -> pa.ListArray:
    """Decode the output of :func:`encode_varints` back into lists of longs."""
    encoded = lists.flatten()
    varint_bytes = np.asarray(encoded.fill_null(0))
    last_byte_idx = np.flatnonzero(varint_bytes >= 0)
    offsets = np.searchsorted(last_byte_idx, _list_offsets(lists))
    totals = np.cumsum(
        (varint_bytes & 127).astype(np.uint64)
        << _bit_shifts(np.append(0, last_byte_idx + 1))
    )[last_byte_idx]
    previous_totals = np.append(np.uint64(0), totals)
    totals -= (
        np.repeat(previous_totals[offsets[:-1]], np.diff(offsets))
        if ascending
        else previous_totals[:-1]
    )
    values = pa.array(
        totals.view(np.int64), mask=np.asarray(encoded.is_null())[last_byte_idx]
    )
    return pa.ListArray.from_arrays(offsets, values, mask=lists.is_null())
