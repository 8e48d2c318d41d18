"""Texts as flat byte arrays, so that numpy can work on many documents at once.

Arrow already holds a text column as one run of UTF-8 bytes plus offsets.
The helpers here expose that run, find and fingerprint the words in it, and
pack sorted fingerprints tightly before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

#: Documents are handled in blocks of about this many bytes, which bounds a task's memory.
BLOCK_BYTES = 1 << 20

#: Bytes that separate words: ASCII white space, or all ASCII but letters and digits.
SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.array([byte < 0x80 and not chr(byte).isalnum() for byte in range(256)])

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A fingerprint of ordered pairs of fingerprints."""
    return mix(first * np.uint64(_BASE) + second + np.uint64(0x632BE59BD9B4E019))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and the offset of each text, ends included (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text is a block of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


def powers(count: int, base: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray,
          separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words of texts, A-Z lower-cased, in order.

    Returns the 64-bit fingerprint of every word and, per text, the index of
    its first word (one more entry at the end).
    """
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~separators[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside
    before[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = inside
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_CODES[data] * powers(len(data), _BASE), out=sums[1:])
    codes = (sums[ends] - sums[starts]) * powers(len(data), _INVERSE)[starts]
    return mix(codes + (ends - starts).astype(np.uint64)), np.searchsorted(starts, offsets)


def pack(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes; the rarely used high bytes cost next to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize)
    return zstandard.ZstdCompressor(level=1).compress(planes.T.tobytes())


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """The integers that :func:`pack` packed, ``kind`` being their numpy type."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(kind).reshape(-1)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers, packed as differences."""
    return pack(np.diff(values, prepend=np.zeros(1, values.dtype)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)
