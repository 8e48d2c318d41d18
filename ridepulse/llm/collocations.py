"""Collocations: phrases whose words stand together far more often than by chance.

Each block of texts becomes a weighted acyclic automaton that maps its phrases of
one to three words to their counts. It is built level by level from the sorted
phrases: a state is a phrase, numbered in order, and its arcs are the words that
continue it. The automata are cut into ranges of prefixes and the cuts of one range
are united, equal paths adding their weights. Frequent phrases are then composed
with the united counts to look up the parts that they can be cut into.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.blocks import blocks, mix, pack, text_bytes, unpack
from ridepulse.llm.exchange import count_chunks
from ridepulse.session import written

#: Text bytes of an automaton, and of the texts whose phrases fill a range.
AUTOMATON_BYTES, RANGE_BYTES = 4 << 20, 4 << 20
#: A phrase of so many occurrences is a candidate.
LEAST_COUNT = 10
#: Percent of a phrase's occurrences inside a longer one from which only the longer one counts.
COVERED = 50
TOP = 2000
#: Parts that a language's candidates are first ranked in.
SPREAD = 8

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
ENDS_PIECE = np.isin(np.arange(256), list(b".,;:!?\x0a\x0b\x0c\x0d"))
ENDS_WORD = ENDS_PIECE | np.isin(np.arange(256), list(b"\x20\x09"))

CUTS = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("words", pa.binary()), ("first", pa.binary()),
                  ("second", pa.binary()), ("third", pa.binary()), ("counts", pa.binary())])
COUNTS = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()), ("n", pa.int64())])


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Per word its number in the sorted vocabulary; the vocabulary; and per word the piece it stands in."""
    inside = ~ENDS_WORD[data]
    goes_on = np.zeros(len(data), dtype=bool)
    goes_on[1:] = inside[:-1]
    goes_on[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~goes_on)
    kept = np.concatenate([[0], np.cumsum(inside)])
    bounds = np.append(kept[starts], kept[-1])
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(LOWER[data[inside]])])
    coded = words.dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    piece = np.cumsum(ENDS_PIECE[data])[starts] + np.searchsorted(offsets, starts, side="right")
    return place[coded.indices.to_numpy()], coded.dictionary.take(pa.array(order)).to_pylist(), piece


def next_level(state: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Arcs out of states: per occurrence its new state; per new state the old one, the word and the count."""
    arcs, new, counts = np.unique(state * size + word, return_inverse=True, return_counts=True)
    return new.reshape(-1), arcs // size, arcs % size, counts


def build_automaton(data: np.ndarray, offsets: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The vocabulary and the phrases of texts: columns first, second and third word (-1: none) and count."""
    word, vocabulary, piece = find_words(data, offsets)
    size = max(1, len(vocabulary))
    levels = [np.column_stack([np.arange(len(vocabulary)), *np.full((2, len(vocabulary)), -1),
                               np.bincount(word, minlength=len(vocabulary))])]
    pairs = np.flatnonzero(piece[1:] == piece[:-1])
    state, first, second, counts = next_level(word[pairs], word[pairs + 1], size)
    levels.append(np.column_stack([first, second, np.full(len(first), -1), counts]))
    triples = np.flatnonzero(pairs[1:] == pairs[:-1] + 1)
    _, before, third, counts = next_level(state[triples], word[pairs[triples] + 2], size)
    levels.append(np.column_stack([first[before], second[before], third, counts]))
    return vocabulary, np.concatenate(levels)


def cut_automaton(lang: str, vocabulary: list[bytes], phrases: np.ndarray, parts: int) -> pa.Table:
    """A row per range of prefixes; the first two words decide, so that all that continues them stays together."""
    codes = np.array([*map(crc32, vocabulary), 0], np.uint64)
    prefix = mix(codes[phrases[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + codes[phrases[:, 1]])
    part = (prefix % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    phrases, (filled, firsts) = phrases[order], np.unique(part[order], return_index=True)
    rows = []
    for number, own in zip(filled.tolist(), np.split(phrases, firsts[1:]), strict=True):
        used, local = np.unique(own[:, :3], return_inverse=True)
        local = local.reshape(-1, 3).astype(np.int32) - int(used[0] < 0)
        rows.append({"part": number, "lang": lang, "words": b" ".join(vocabulary[at] for at in used[used >= 0].tolist()),
                     "first": pack(local[:, 0]), "second": pack(local[:, 1]), "third": pack(local[:, 2]),
                     "counts": pack(own[:, 3])})
    return pa.Table.from_pylist(rows, CUTS)


def _build_automata(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            data, offsets = text_bytes(batch.filter(pc.equal(batch["lang"], lang))["text"])
            for start, stop in blocks(offsets, AUTOMATON_BYTES):
                automaton = build_automaton(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
                if len(automaton[1]):
                    yield from cut_automaton(lang.as_py(), *automaton, parts).to_batches()


def unite(rows: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """The united vocabulary of cut automata, and their phrases with added counts."""
    lists = [words.split(b" ") for words in rows["words"].to_pylist()]
    coded = pa.array([word for words in lists for word in words], pa.binary()).dictionary_encode()
    number = np.append(coded.indices.to_numpy(), -1)
    firsts = np.cumsum([0, *map(len, lists[:-1])])

    def column(name: str) -> np.ndarray:
        local = [unpack(packed, np.int32).astype(np.int64) for packed in rows[name].to_pylist()]
        return np.concatenate([number[np.where(own < 0, -1, own + first)] for own, first in zip(local, firsts, strict=True)])

    size = len(coded.dictionary) + 1
    first, second, third = (column(name) for name in ("first", "second", "third"))
    pairs, state = np.unique(first * size + second + 1, return_inverse=True)
    phrases, at = np.unique(state.reshape(-1) * size + third + 1, return_inverse=True)
    counts = np.zeros(len(phrases), np.int64)
    np.add.at(counts, at.reshape(-1), np.concatenate([unpack(packed, np.int64) for packed in rows["counts"].to_pylist()]))
    before = pairs[phrases // size]
    return coded.dictionary, np.column_stack([before // size, before % size - 1, phrases % size - 1, counts])


def _unite_range(table: pa.Table, least_count: int) -> pa.Table:
    """The frequent phrases of a range, and a row without phrase with the number of all words."""
    found = []
    for lang in table["lang"].unique():
        words, phrases = unite(table.filter(pc.equal(table["lang"], lang)))
        total = int(phrases[phrases[:, 1] < 0, 3].sum())
        found.append({"lang": lang.as_py(), "size": 0, "phrase": None, "n": total})
        for *numbers, n in phrases[phrases[:, 3] >= least_count].tolist():
            own = [words[number].as_py() for number in numbers if number >= 0]
            found.append({"lang": lang.as_py(), "size": len(own), "phrase": b" ".join(own).decode(), "n": n})
    return pa.Table.from_pylist(found, COUNTS)


def count_phrases(docs: DataFrame, least_count: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to three words that a language has often: ``lang, size, phrase, n``.

    Rows of ``size`` 0 add up to the number of all words of a language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    parts = count_chunks(docs, RANGE_BYTES)
    cuts = docs.mapInArrow(partial(_build_automata, parts=parts),
                           "part int, lang string, words binary, first binary, second binary, third binary, counts binary")
    return cuts.groupBy("part").applyInArrow(lambda table: _unite_range(table, least_count),
                                             "lang string, size int, phrase string, n long")


def look_up_parts(counts: DataFrame) -> DataFrame:
    """Per candidate its weakest cut: ``lang, phrase, a, score, l, r``.

    A cut's score is the floor of 1,000,000 a * a / (l * r), for the counts of the
    phrase and of its two parts. Of equal cuts the one after fewer words counts.
    """
    cuts = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), F.expr(
        "explode(sequence(1, size - 1))").alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substr(phrase, length(left) + 2)"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    score = F.expr("(1000000 * cast(a AS decimal(38, 0)) * a) div (cast(l AS decimal(38, 0)) * r)")
    weakest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "cut.a", "cut.score", "cut.l", "cut.r")


def drop_covered(candidates: DataFrame) -> DataFrame:
    """The candidates that aren't mostly parts of a longer one."""
    inner = candidates.where("phrase LIKE '% % %'").select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', 2)"), F.expr("substring_index(phrase, ' ', -2)"))).alias("phrase"))
    longest = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return candidates.join(longest, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * longer < {COVERED} * a").drop("longer")


def find_collocations(docs: DataFrame, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The strongest phrases of two or three words of each language.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase's occurrences, those
    of the parts of its weakest cut, all words of the language, and the score (see
    :func:`look_up_parts`). Texts are cut into pieces at punctuation marks and line
    ends, and into words at spaces and tabs, with A-Z in lower case; phrases stay
    within pieces. Phrases of fewer than ``least_count`` occurrences, and those that
    stand inside a longer one half the time or more, are left out. Ties rank by count,
    then by spelling. A null language counts as ``und``, a null text as empty; repeated
    rows count each.
    """
    counts = written(count_phrases(docs, least_count), "phrase-counts")
    candidates = drop_covered(written(look_up_parts(counts), "candidates"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # Ranked in parts first, so that no task gets all candidates of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))
    best = (candidates.withColumn("part", part)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top))
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
