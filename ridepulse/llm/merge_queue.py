"""BPE by a queue of merges: encoding with a tokenizer file, and decoding.

A word's symbols form a doubly linked list. Every neighbouring pair that the
vocabulary can merge waits in a priority queue, lowest rank first and leftmost
among equals. A merge joins two symbols and queues the new neighbours; entries
whose symbols have changed since are skipped. A word of any length thus takes
time in proportion to its length times its logarithm. Decoding concatenates the
vocabulary's strings.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.blocks import blocks, text_bytes
from ridepulse.llm.bpe import ALWAYS_SPLIT

#: Words whose ids are remembered (per Python process), and the longest word of them, in characters.
REMEMBERED, LONGEST_REMEMBERED = 1 << 19, 40
#: Longer texts are split into words piece by piece.
PIECE = 1 << 20

#: Letters and digits of Unicode 16, as code points, that Python's own table may not have yet.
NEW_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
    11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
NEW_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
SPACES = "9-D 20 85 A0 1680 2000-200A 2028-2029 202F 205F 3000"
BEYOND_16_BITS = re.compile("[\U00010000-\U0010FFFF]")


def code_points(ranges: str) -> list[int]:
    """The code points of hexadecimal ranges."""
    bounds = [part.partition("-") for part in ranges.split()]
    return [code for low, _, high in bounds for code in range(int(low, 16), int(high or low, 16) + 1)]


@cache
def split_pattern(limit: int) -> re.Pattern:
    """The words of byte-level BPE, for texts of code points below ``limit``.

    Contractions, letters, digits and other characters, each with the space
    before, and white space, of which the last space belongs to what follows.
    Spelled out for Python's own engine, which is several times faster than one
    that knows Unicode classes; small character tables are faster still.
    """
    def any_of(codes: set[int]) -> str:
        runs: list[list[int]] = []
        for code in sorted(code for code in codes if code < limit):
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
        return "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in runs)

    kinds: dict[str, set[int]] = {"L": set(code_points(NEW_LETTERS)), "N": set(code_points(NEW_DIGITS))}
    for code in range(limit):
        kinds.setdefault(unicodedata.category(chr(code))[0], set()).add(code)
    letters, digits, spaces = any_of(kinds["L"]), any_of(kinds["N"]), any_of(set(code_points(SPACES)))
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{spaces}{letters}{digits}]+"
                      f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+")


def byte_letters() -> dict[str, int]:
    """The visible character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, and those from U+0100 up
    for the remaining bytes in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + at): byte for at, byte in enumerate(hidden)}


class Tokenizer:
    """A byte-level BPE tokenizer file: its vocabulary, merges and added tokens."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        before, model, added = settings["pre_tokenizer"], settings["model"], settings["added_tokens"]
        if (settings["normalizer"] or model["type"] != "BPE" or before["type"] != "ByteLevel" or before["add_prefix_space"]
                or any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added)):
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        letters, ids = byte_letters(), model["vocab"]
        self.size = max([*ids.values(), *(token["id"] for token in added)]) + 1
        self.strings = {number: bytes(letters[letter] for letter in token) for token, number in ids.items()}
        self.symbols = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda both: both[1])]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
        # By pair, rank and merged symbol in one number, which orders as the rank does.
        self.merges = {ids[left] * self.size + ids[right]: rank * self.size + ids[left + right]
                       for rank, (left, right) in enumerate(pairs)}
        self.added = {token["content"]: token["id"] for token in added}
        self.strings |= {number: token.encode() for token, number in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.split_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        self.known = Remembered(self)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        merges, size, end = self.merges, self.size, len(word)
        gone = -size * size  # no pair with it can be merged; it also stands beyond both ends
        ids = [self.symbols[byte] for byte in word] + [gone]
        after, before = list(range(1, end + 1)), list(range(-1, end))
        queue = [(merges[pair], at) for at in range(end - 1) if (pair := ids[at] * size + ids[at + 1]) in merges]
        heapify(queue)
        while queue:
            merge, at = heappop(queue)
            following = after[at]
            if merges.get(ids[at] * size + ids[following]) != merge:
                continue  # one of the two has been merged since
            merged = merge % size
            ids[at], ids[following] = merged, gone
            after[at] = following = after[following]
            before[following] = at
            if found := merges.get(merged * size + ids[following]):
                heappush(queue, (found, at))
            previous = before[at]
            if found := merges.get(ids[previous] * size + merged):
                heappush(queue, (found, previous))
        return [number for number in ids if number != gone]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        parts, ids = self.split_added.split(text) if self.split_added else [text], []
        for at, part in enumerate(parts):
            if at % 2:
                ids.append(pack_ids([self.added[part]]))
            else:
                ids += (b"".join(map(self.known.__getitem__, words)) for words in self.split(part))
        return b"".join(ids)

    def split(self, text: str) -> Iterator[list[str]]:
        """The words of a text, in runs that end where the pattern always splits."""
        words, start = split_pattern(0x110000 if BEYOND_16_BITS.search(text) else 0x10000), 0
        while len(text) - start > PIECE and (found := ALWAYS_SPLIT.search(text, start + PIECE)):
            yield words.findall(text, start, found.end())
            start = found.end()
        yield words.findall(text, start)

    def decode(self, ids: bytes) -> bytes:
        """The text's UTF-8 bytes; what isn't valid UTF-8 becomes U+FFFD."""
        joined = b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return joined.decode("utf-8", "replace").encode()


class Remembered(dict):
    """Packed ids by word; frequent words are merged once."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = pack_ids(self.tokenizer.merge(word.encode()))
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes() if len(ids) > 64 else b"".join(number.to_bytes(4, "little") for number in ids)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return Tokenizer(path)


def _encode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encode = load_tokenizer(path).encode
    for whole in batches:
        for start, stop in blocks(text_bytes(whole["text"])[1]):  # what follows then holds little at a time
            batch = whole.slice(start, stop - start)
            ids = [encode(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(own) // 4 for own in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])


def _decode_batches(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    decode = load_tokenizer(path).decode
    for batch in batches:
        texts = [decode(ids.as_py() or b"") for ids in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every whole text: ``doc_id, n_tokens, token_ids``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Added tokens,
    such as an end-of-text mark, are recognised where a text spells them out. A
    null or empty text has no tokens; repeated rows give repeated results, and
    other columns are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode_batches, path=tokenizer_file),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids binary")


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The encoded rows with ``decoded``, the UTF-8 bytes of the text that their ids stand for."""
    encoded = encoded.select("doc_id", "n_tokens", "token_ids")
    return encoded.mapInArrow(partial(_decode_batches, path=tokenizer_file),
                              encoded.select("*", F.lit(b"").alias("decoded")).schema)


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Texts encoded and decoded again in one pass: ``doc_id, n_tokens, token_ids, decoded``.

    As :func:`encode_documents` and :func:`decode_documents`, with one Python worker per
    task instead of two.
    """
    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decode_batches(_encode_batches(batches, tokenizer_file), tokenizer_file)

    return docs.select("doc_id", "text").mapInArrow(
        both, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, token_ids binary, decoded binary")
