"""Tests for the binary array encoding used to bin sparse book vectors."""

import numpy as np
from ratingloom.operators.arrays import from_binary, to_binary


def test_from_binary_respects_slice_offset():
    values, offsets = from_binary(
        to_binary(np.arange(5, dtype=np.uint16), np.array([0, 2, 2, 5]))[1:], np.uint16
    )
    assert (list(values), list(offsets)) == ([2, 3, 4], [0, 0, 3])
