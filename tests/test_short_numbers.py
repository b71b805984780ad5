"""Test that varint encoding of integer lists is compact and lossless."""

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from exprlake.functions.short_numbers import decode_varints, encode_varints

LONGS = pa.list_(pa.int64())
NUMBERS = st.none() | st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@settings(database=None, deadline=None)
@given(st.lists(st.none() | st.lists(NUMBERS)), st.booleans())
@example([[-(2**63), -1, 0, 127, 128, 2**63 - 1, None], [], None, [None], [5]], True)
@example([], True)
def test_varint_round_trip(lists, ascending):
    if ascending:
        lists = [
            row and sorted(row, key=lambda n: (n is None, n or 0)) for row in lists
        ]
    encoded = encode_varints(pa.array(lists, LONGS), ascending)
    assert decode_varints(encoded, ascending).to_pylist() == lists
    assert decode_varints(encoded[1:], ascending).to_pylist() == lists[1:]


def test_small_deltas_encode_to_one_byte_each():
    encoded = encode_varints(
        pa.array([range(700_000_000, 700_100_000, 100)], LONGS), ascending=True
    )
    assert encoded.type == pa.list_(pa.int8()) and len(encoded.flatten()) == 5 + 999
