"""Byte-level BPE as a tree of joinable pieces.

A text is encoded by halves, down to short leaves, and the token lists are
joined up the tree. Near a cut both sides may have been tokenized differently
than in the whole text, so the join re-encodes a window around it. The window
grows until both of its ends are places where the split pattern always breaks:
between a letter or digit and a following space or line end. No token crosses
such a place whatever stands around it, so all tokens outside the window are
final. Decoding concatenates the halves' bytes in the same way.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.blocks import blocks, text_bytes

#: The split pattern that the rank files are made for.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Texts of up to this many characters, and lists of as many tokens, are leaves.
LEAF = 4096

ALWAYS_SPLIT = re.compile(r"[^\W_](?=[ \n])")

Encode = Callable[[str], np.ndarray]


@cache
def load_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, loaded once per Python process."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_tree(text: str, encode: Encode, leaf: int = LEAF) -> np.ndarray:
    """Token ids of a text, joined from its halves; ``encode`` encodes short texts."""
    if len(text) <= max(leaf, 1):
        return encode(text)
    left, right = text[:len(text) // 2], text[len(text) // 2:]
    return join_tokens(left, encode_tree(left, encode, leaf), right, encode_tree(right, encode, leaf), encode)


def join_tokens(left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray,
                encode: Encode) -> np.ndarray:
    """Token ids of ``left + right`` from the ids of both."""
    start, stop = last_split(left), first_split(right)
    settled_left = len(left_ids) - len(encode(left[start:]))
    return np.concatenate([left_ids[:settled_left], encode(left[start:] + right[:stop]),
                           right_ids[len(encode(right[:stop])):]])


def last_split(text: str) -> int:
    """The last place where the pattern always splits; 0 if the window grows to the whole text."""
    reach = 32
    while reach // 2 < len(text):
        start = max(0, len(text) - reach)
        if found := [m.end() for m in ALWAYS_SPLIT.finditer(text, start)]:
            return found[-1]
        reach *= 2
    return 0


def first_split(text: str) -> int:
    """The first place where the pattern always splits, or the text's end."""
    found = ALWAYS_SPLIT.search(text)
    return found.end() if found else len(text)


def decode_tree(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf: int = LEAF) -> bytes:
    """The bytes of token ids: those of the left half, then those of the right."""
    if len(ids) <= max(leaf, 1):
        return decode(ids.tolist())
    middle = len(ids) // 2
    return decode_tree(ids[:middle], decode, leaf) + decode_tree(ids[middle:], decode, leaf)


def _encode_batches(batches: Iterator[pa.RecordBatch], ranks_file: str, leaf: int) -> Iterator[pa.RecordBatch]:
    encode = partial(load_encoding(ranks_file).encode_to_numpy, disallowed_special=())
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for first, last in blocks(offsets):  # what follows then holds little at a time
            counts, packed = [], []
            for start, stop in zip(offsets[first:last], offsets[first + 1:last + 1], strict=True):
                ids = encode_tree(data[start:stop].tobytes().decode("utf-8", "replace"), encode, leaf)
                counts.append(len(ids))
                packed.append(ids.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:last], pa.array(counts, pa.int64()), pa.array(packed, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], ranks_file: str, leaf: int) -> Iterator[pa.RecordBatch]:
    decode = load_encoding(ranks_file).decode_bytes
    for batch in batches:
        texts = [decode_tree(np.frombuffer(ids or b"", "<u4"), decode, leaf)
                 for ids in batch["token_ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_tokens"], batch["token_ids"], pa.array(texts, pa.binary())],
            ["doc_id", "n_tokens", "token_ids", "decoded"])


def encode_documents(docs: DataFrame, ranks_file: str, leaf: int = LEAF) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, token_ids``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. A
    null or empty text has no tokens. Rows are independent: repeated rows give
    repeated results and other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, ranks_file=ranks_file, leaf=leaf),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str, leaf: int = LEAF) -> DataFrame:
    """The encoded rows with ``decoded``, the UTF-8 bytes that their ids stand for."""
    encoded = encoded.select("doc_id", "n_tokens", "token_ids")
    return encoded.mapInArrow(partial(_decode_batches, ranks_file=ranks_file, leaf=leaf),
                              encoded.select("*", F.lit(b"").alias("decoded")).schema)


def round_trip(docs: DataFrame, ranks_file: str, leaf: int = LEAF) -> DataFrame:
    """Texts encoded and decoded again in one pass: ``doc_id, n_tokens, token_ids, decoded``.

    As :func:`encode_documents` and :func:`decode_documents`, with one Python worker per
    task instead of two.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(_encode_batches(batches, ranks_file, leaf), ranks_file, leaf)

    return docs.select("doc_id", "text").mapInArrow(
        both, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids binary, decoded binary")
