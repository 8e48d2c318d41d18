"""Fingerprints dealt to parts: every one once, in order, and as many rows as parts that are filled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm.blocks import pack_sorted, unpack_sorted
from ridepulse.llm.exchange import to_parts

SCHEMA = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary())])


@pytest.mark.parametrize("parts", [1, 7, 50_000_000])
@pytest.mark.parametrize("size", [0, 1, 2000])
def test_parts_divide_the_keys_in_order(parts, size):
    keys = np.sort(np.random.default_rng(size).integers(0, 2**64, size, dtype=np.uint64))
    if size:
        keys[0], keys[-1] = 0 if size > 1 else keys[0], 2**64 - 1
    rows = to_parts(3, keys, parts, {"keys": (keys, pack_sorted)}, SCHEMA).to_pylist()
    sent = [unpack_sorted(row["keys"]) for row in rows]
    assert np.array_equal(np.concatenate([keys[:0], *sent]), keys) and all(map(len, sent))
    numbers = [row["part"] for row in rows]
    assert numbers == sorted(set(numbers)) and all(0 <= number < parts for number in numbers)
    assert all(int(key) * parts >> 64 in (number, number + 1) for number, own in zip(numbers, sent, strict=True) for key in own)
