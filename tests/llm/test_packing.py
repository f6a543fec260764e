"""Round-trip tests for packing and unpacking rows of integer key-value pairs."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tarnworks.llm.arrays import RaggedArray
from tarnworks.llm.packing import pack_entries, unpack_entries

UINT32_VALUES = st.integers(0, 2**32 - 1)


@given(st.lists(st.lists(st.tuples(UINT32_VALUES, UINT32_VALUES)).map(sorted)))
def test_pack_unpack_round_trip(rows):
    keys, values = np.array(sum(rows, []), np.uint32).reshape(-1, 2).T
    unpacked_keys, unpacked_values = unpack_entries(
        pack_entries(RaggedArray.of(keys, list(map(len, rows))), values)
    )
    assert unpacked_keys.lengths.tolist() == list(map(len, rows))
    assert (unpacked_keys.values.tolist(), unpacked_values.tolist()) == (
        keys.tolist(),
        values.tolist(),
    )
