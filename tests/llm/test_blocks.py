"""The packed form in which hashes travel between blocks of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matchstats.llm import blocks as B


def test_questions_travel_without_unused_bytes():
    owners = [np.array([1, 1, 1]), np.array([300, 2]), np.array([B.NO_ID, -5]), np.array([0])]
    packed = [B._planes(values) for values in owners]
    assert [len(p) for p in packed] == [3, 4, 16, 0]
    joined = B._join_planes(pa.chunked_array([packed]), [3, 2, 2, 1], np.int64)
    assert joined.tolist() == [1, 1, 1, 300, 2, B.NO_ID, -5, 0]
    assert B._join_planes(pa.chunked_array([packed[:2]]), [3, 2]).dtype == np.uint16
    assert len(B._planes(np.zeros(2, np.uint64), 8)) == 16
