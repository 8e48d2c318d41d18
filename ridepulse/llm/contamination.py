"""Benchmark items that leaked into training texts, edited copies included.

An item's three-word sequences are its seeds if few other items hold them, as they do
an opening that many questions share. How many documents hold a seed doesn't matter:
what is left of an item that was copied often is frequent, too. Where a text holds two of
an item's seeds about as far apart as the item does, the passage around them is
aligned with the item word by word (Smith-Waterman), and the alignment's score
decides. Passages that hold too few of the item's words to reach the least score,
as around common phrases, are passed over before that.

The items are taken in blocks of bounded size, each searched for in all
documents, so that what every task holds doesn't depend on the benchmark's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.blocks import PUNCTUATION, blocks, mix, text_bytes, words

SEED = 3
#: Items that may hold a seed. An item without two such seeds keeps the two that the fewest others hold.
RARE = 10
#: Items searched for at a time, and bytes of their texts.
BLOCK_ITEMS, BLOCK_BYTES = 20_000, 32 << 20
#: Words by which two seeds may be nearer or farther apart in a text than in the item.
SLACK = 8
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the best possible score from which an alignment counts as a leak.
LEAST_SCORE = 0.5
#: Size of the table that sorts out most sequences before the seeds are searched.
FILTER = 1 << 22


def seeds(tokens: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all three-word sequences within a text, and where they start."""
    if len(tokens) < SEED:
        return tokens[:0], np.zeros(0, np.int64)
    codes = mix(tokens[:-2] * np.uint64(0x9E3779B97F4A7C15) + tokens[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + tokens[2:])
    whole = np.ones(len(codes), dtype=bool)
    for last in (1, 2):
        ends = firsts[1:-1] - last
        whole[ends[(ends >= 0) & (ends < len(codes))]] = False
    at = np.flatnonzero(whole)
    return codes[at], at


def rarest(codes: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Rows of the seeds that at most ``RARE`` items hold, and of each item's two rarest ones."""
    held = np.unique(np.column_stack([codes, item.astype(np.uint64)]), axis=0)[:, 0]
    held, counts = np.unique(held, return_counts=True)
    n_items = counts[np.searchsorted(held, codes)]
    order = np.lexsort((n_items, item))
    place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    return np.sort(order[(n_items[order] <= RARE) | (place < 2)])


class SeedIndex:
    """The seeds of a block of items, ascending, with the items and positions they come from."""

    def __init__(self, ids: list[int], texts: list[str | None]) -> None:
        data, offsets = text_bytes(pa.array(texts, pa.string()))
        self.ids = ids
        self.tokens, self.firsts = words(data, offsets, PUNCTUATION)
        codes, at = seeds(self.tokens, self.firsts)
        item = np.searchsorted(self.firsts, at, side="right") - 1
        rare = rarest(codes, item)
        order = rare[np.argsort(codes[rare], kind="stable")]
        self.codes, self.at, self.item = codes[order], at[order], item[order]

    def search(self, codes: np.ndarray) -> np.ndarray:
        """Rows of ``codes`` that are seeds."""
        known = np.zeros(FILTER, dtype=bool)
        known[self.codes % FILTER] = True
        rows = np.flatnonzero(known[codes % FILTER])
        place = np.minimum(np.searchsorted(self.codes, codes[rows]), len(self.codes) - 1)
        return rows[self.codes[place] == codes[rows]]


def text_seeds(batch: pa.RecordBatch, index: SeedIndex) -> Iterator[tuple]:
    """Per block of texts: first row, words, their starts, and code and position of the seeds found."""
    data, offsets = text_bytes(batch["text"])
    for start, stop in blocks(offsets):
        tokens, firsts = words(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start], PUNCTUATION)
        codes, at = seeds(tokens, firsts)
        found = index.search(codes)
        yield start, tokens, firsts, codes[found], at[found]


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score, and the passage's word with which it ends."""
    steps = np.arange(len(passage) + 1) * -GAP
    above, best, end = np.zeros(len(passage) + 1, int), 0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + steps) - steps
        if above.max() > best:
            best, end = int(above.max()), int(above.argmax()) - 1
    return best, end


def _find_leaks(batches: Iterator[pa.RecordBatch], index: SeedIndex, align: Callable = align) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaks = {}
        for start, tokens, firsts, codes, at in text_seeds(batch, index):
            low, high = np.searchsorted(index.codes, codes), np.searchsorted(index.codes, codes, side="right")
            each = np.repeat(np.arange(len(codes)), high - low)
            entry = np.arange(len(each)) - np.repeat(np.cumsum(high - low) - high, high - low)
            item, position = index.item[entry], index.at[entry]
            shift = at[each] - (position - index.firsts[item])  # where the item would start
            text = np.searchsorted(firsts, at[each], side="right") - 1
            order = np.lexsort((shift, item, text))
            item, position, shift, text = item[order], position[order], shift[order], text[order]
            new = np.ones(len(order), dtype=bool)
            new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] > shift[:-1] + SLACK)
            bounds = np.append(np.flatnonzero(new), len(order))
            # One seed alone is enough for the shortest items only.
            several = np.maximum.reduceat(position, bounds[:-1]) > np.minimum.reduceat(position, bounds[:-1]) if len(order) else new
            first_item = item[bounds[:-1]]
            several |= index.firsts[first_item + 1] - index.firsts[first_item] <= SEED + 1
            for low, high in zip(bounds[:-1][several], bounds[1:][several], strict=True):
                own = index.tokens[index.firsts[item[low]]:index.firsts[item[low] + 1]]
                first = max(firsts[text[low]], shift[low] - SLACK)
                last = min(firsts[text[low] + 1], shift[high - 1] + len(own) + SLACK)
                if np.isin(own, tokens[first:last]).sum() < LEAST_SCORE * len(own):
                    continue
                score, end = align(own, tokens[first:last])
                if score >= LEAST_SCORE * MATCH * len(own):
                    _, back = align(own[::-1], tokens[first:first + end + 1][::-1])
                    base = first - firsts[text[low]]
                    leak = (score / (MATCH * len(own)), int(base + end - back), int(base + end))
                    key = (start + int(text[low]), int(item[low]))
                    leaks[key] = max(leak, leaks.get(key, leak))
        rows, items = [row for row, _ in leaks], [index.ids[item] for _, item in leaks]
        score, first, last = zip(*leaks.values(), strict=True) if leaks else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(items, pa.int64()), pa.array(score, pa.float64()),
             pa.array(first, pa.int64()), pa.array(last, pa.int64())],
            ["doc_id", "item_id", "score", "first_word", "last_word"])


def find_leaks(docs: DataFrame, items: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Benchmark items found in documents: ``doc_id, item_id, score, first_word, last_word``.

    One row per document and item, with the best passage: its share of the
    highest possible alignment score (at least 0.5) and its word positions
    (letters and digits make words; counted from 0). Documents without leaks
    have no row. Null texts hold nothing; an item of fewer than three words
    can't be told from chance and is never found. Repeated rows are judged alike.
    """
    docs = docs.select("doc_id", "text")
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    # Equal texts of several items are searched for once.
    ids = items.select("item_id", F.xxhash64("text").alias("text_code"))
    texts = items.select(F.xxhash64("text").alias("text_code"), "text").distinct()
    count, size = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_blocks = max(count // block_items, (size or 0) // BLOCK_BYTES) + 1
    result = T.StructType([docs.schema["doc_id"], T.StructField("item_id", T.LongType()),
                           T.StructField("score", T.DoubleType()), T.StructField("first_word", T.LongType()),
                           T.StructField("last_word", T.LongType())])
    found = []
    for number in range(n_blocks):
        block = texts.where(F.pmod("text_code", F.lit(n_blocks)) == number).collect()
        index = SeedIndex([row.text_code for row in block], [row.text for row in block])
        if len(index.codes):
            found.append(docs.mapInArrow(partial(_find_leaks, index=index), result))
    if not found:
        return docs.sparkSession.createDataFrame([], result)
    leaks = reduce(DataFrame.union, found).withColumnRenamed("item_id", "text_code")
    return leaks.join(ids, "text_code").select("doc_id", "item_id", "score", "first_word", "last_word")
