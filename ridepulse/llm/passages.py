"""Passages that repeat an earlier document, edited copies included.

Seeds are five-word sequences. Of six neighbouring ones the smallest by
fingerprint is taken, so equal passages choose equal seeds. Every seed is
traced to the first document that holds it, which gives each later document
one partner per seed however many copies exist. The pieces of a passage may have
stood in other documents before. Where neighbouring seeds lead to different places
although others hold them all, longer seeds, up to nearly the length of a passage,
lead to the document that first held the pieces together. Matches with one partner
are chained in order of both texts: a chain earns its matched words and pays for
the gaps, and a Fenwick tree finds the best chain near enough to continue. The words
of promising chains are then sent to the partner's text and aligned with it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.blocks import mix, pack, pack_sorted, powers, unpack, unpack_sorted, words
from ridepulse.llm.exchange import chunk_of, count_chunks, deal, text_blocks, to_parts

SEED, WINDOW = 5, 6
#: Words by which longer seeds grow (two short ones), and those of the longest: it fits any passage.
STEP, LONGEST = 2 * SEED, 45
#: What a word of gap costs, in matched words, and words of a gap that no chain crosses.
GAP_COST, LONGEST_GAP = 0.1, 60
#: Matched stretch from which a chain is aligned, and words and share of equal words that make a repeat.
LEAST_CHAIN, LEAST_WORDS, LEAST_EQUAL = 20, 50, 0.75
#: Words around a chain that are aligned as well, since the first and last seeds lie inside the passage.
MARGIN = 24

NONE = -2**63
NO_CHAIN = (-np.inf, -1)
SENT = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()),
                  ("at", pa.binary())])
FIRSTS = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("docs", pa.binary()), ("at", pa.binary())])
CHAINS = pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()), ("first_word", pa.int64()),
                    ("matches", pa.binary()), ("words", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                    ("source_id", pa.int64()), ("source_first_word", pa.int64()), ("equal_share", pa.float64())])


def ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.float64(): "double"}
    return ", ".join(f"{field.name} {names[field.type]}" for field in schema)


class Seeds(NamedTuple):
    """Seeds of a chunk: fingerprint, table row, first word in the text, length in words."""
    codes: np.ndarray
    row: np.ndarray
    at: np.ndarray
    length: np.ndarray

    def take(self, which: np.ndarray) -> Seeds:
        return Seeds(*(values[which] for values in self))


class Places(NamedTuple):
    """The first place of each seed in all documents, and whether others hold it, too."""
    docs: np.ndarray
    at: np.ndarray
    repeated: np.ndarray


def find_seeds(table: pa.Table) -> tuple[Seeds, list[np.ndarray]]:
    """The short seeds of a chunk by row and place, and the words of each text."""
    weights, parts, texts = powers(SEED + 1, 0x9E3779B97F4A7C15), [], []
    for rows, data, offsets in text_blocks(table):
        tokens, firsts = words(data, offsets)
        texts += [tokens[first:last].astype(np.uint32) for first, last in zip(firsts[:-1], firsts[1:], strict=True)]
        count = len(tokens) - SEED + 1
        if count < WINDOW:
            continue
        codes = mix(sum(tokens[k:k + count] * weights[k + 1] for k in range(SEED)))
        inside = np.ones(count - WINDOW + 1, dtype=bool)  # windows that don't run into the next text
        for end in firsts[1:-1]:
            inside[max(0, end - SEED - WINDOW + 2):end] = False
        windows = np.lib.stride_tricks.sliding_window_view(codes, WINDOW)
        at = np.unique((windows.argmin(axis=1) + np.arange(len(windows)))[inside])
        row = np.searchsorted(firsts, at, side="right") - 1
        parts.append(Seeds(codes[at], row + rows.start, at - firsts[row], np.full(len(at), SEED)))
    if not parts:
        return Seeds(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3), texts
    return Seeds(*map(np.concatenate, zip(*parts, strict=True))), texts


def find_long_seeds(seeds: Seeds, places: Places, texts: list[np.ndarray]) -> Seeds:
    """Longer seeds over pieces that are all repeated, but didn't first stand together.

    A copy of the same words has the same short seeds, except for those so close to an
    end that words beyond it matter. Only the others decide, so that all copies agree.
    """
    starts = np.cumsum([0, *map(len, texts)])
    word = starts[seeds.row] + seeds.at
    shift = places.at - seeds.at
    strange = np.concatenate([[0], np.cumsum(~places.repeated)])
    joint = np.zeros(len(word) + 1, np.int64)  # seeds so far that don't go on where the one before would
    joint[2:] = np.cumsum((places.docs[1:] != places.docs[:-1]) | (shift[1:] != shift[:-1]))
    tokens = np.concatenate([*texts, np.zeros(0, np.uint32)]).astype(np.uint64)
    weights, found = powers(LONGEST + 1, 0xC2B2AE3D27D4EB4F)[1:], []
    for length in range(SEED + STEP, LONGEST + 1, STEP):
        first = np.searchsorted(word, word + WINDOW - 1)
        last = np.searchsorted(word, word + length - SEED - WINDOW + 1, side="right")  # one beyond
        inner = np.flatnonzero(places.repeated & (last > first) & (strange[last] == strange[first])
                               & (word + length <= starts[seeds.row + 1]))
        low = first[inner]
        apart = (joint[last[inner]] > joint[low + 1]) | (places.docs[low] != places.docs[inner]) | (shift[low] != shift[inner])
        inner = inner[apart]
        for at in range(0, len(inner), 1 << 16):
            own = inner[at:at + (1 << 16)]
            codes = mix((tokens[word[own][:, None] + np.arange(length)] * weights[:length]).sum(axis=1, dtype=np.uint64))
            found.append(Seeds(codes, seeds.row[own], seeds.at[own], np.full(len(own), length)))
    return Seeds(*map(np.concatenate, zip(*found, strict=True))) if found else seeds.take(np.zeros(0, int))


def first_in_chunk(seeds: Seeds, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct seed its first place in the chunk; for each seed which distinct one it is."""
    order = np.lexsort((seeds.at, docs[seeds.row], seeds.codes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = seeds.codes[order][1:] != seeds.codes[order][:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def document_ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].to_numpy()


def _send(table: pa.Table, seeds: Seeds, parts: int) -> pa.Table:
    docs = document_ids(table)
    first, _ = first_in_chunk(seeds, docs)
    own = seeds.take(first)
    return to_parts(table["chunk"][0].as_py(), own.codes, parts, {
        "keys": (own.codes, pack_sorted), "docs": (docs[own.row], pack), "at": (own.at, pack)}, SENT)


def _send_seeds(table: pa.Table, parts: int) -> pa.Table:
    return _send(table, find_seeds(table)[0], parts)


def _send_long_seeds(table: pa.Table, firsts: pa.Table, parts: int) -> pa.Table:
    seeds, texts = find_seeds(table)
    return _send(table, find_long_seeds(seeds, look_up(table, seeds, firsts), texts), parts)


def _trace_seeds(table: pa.Table) -> pa.Table:
    """Where each seed first stood; for the chunk that holds that place itself, whether others hold the seed."""
    sent = [unpack_sorted(keys) for keys in table["keys"].to_pylist()]
    codes = np.concatenate(sent)
    docs, at = (np.concatenate([unpack(part, np.int64) for part in table[name].to_pylist()]) for name in ("docs", "at"))
    order = np.lexsort((at, docs, codes))
    new = np.ones(len(order), dtype=bool)
    new[1:] = codes[order][1:] != codes[order][:-1]
    number = np.cumsum(new) - 1
    first = order[np.flatnonzero(new)][number]
    found_docs, found_at = np.full(len(codes), NONE), np.zeros(len(codes), np.int64)
    found_at[order] = np.bincount(number)[number] > 1
    later = docs[order] > docs[first]
    found_docs[order[later]], found_at[order[later]] = docs[first[later]], at[first[later]]
    bounds = np.cumsum([len(keys) for keys in sent])[:-1]
    return pa.table({"chunk": table["chunk"], "part": table["part"], **{
        name: pa.array(map(pack, np.split(values, bounds)), pa.binary())
        for name, values in (("docs", found_docs), ("at", found_at))}}, schema=FIRSTS)


def look_up(table: pa.Table, seeds: Seeds, firsts: pa.Table) -> Places:
    """What the parts answered for the seeds of a chunk."""
    docs, firsts = document_ids(table), firsts.sort_by("part")
    found_docs, found_at = (np.concatenate([np.zeros(0, np.int64), *(unpack(x, np.int64) for x in firsts[name].to_pylist())])
                            for name in ("docs", "at"))
    first, number = first_in_chunk(seeds, docs)
    here = found_docs == NONE
    several = np.bincount(number, minlength=len(first)) > 1
    return Places(np.where(here, docs[seeds.row[first]], found_docs)[number],
                  np.where(here, seeds.at[first], found_at)[number], (~here | (found_at > 0) | several)[number])


def merge_matches(row: np.ndarray, source: np.ndarray, at: np.ndarray, source_at: np.ndarray) -> tuple[np.ndarray, ...]:
    """Seed matches of each text (``row``) with its partners, overlapping ones at the same distance merged.

    Returns text, partner and (start, source start, words) of each match, ordered by text,
    partner and start.
    """
    order = np.lexsort((at, source_at - at, source, row))
    row, source, at, source_at = row[order], source[order], at[order], source_at[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = ((row[1:] != row[:-1]) | (source[1:] != source[:-1]) | (source_at[1:] - at[1:] != source_at[:-1] - at[:-1])
               | (at[1:] > at[:-1] + SEED))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    order = np.lexsort((source_at[first], at[first], source[first], row[first]))
    first, last = first[order], last[order]
    return row[first], source[first], np.column_stack([at[first], source_at[first], at[last] + SEED - at[first]])


class BestNearby:
    """A Fenwick tree over chains by their end in the source: the best one that ends in a range.

    A chain can be taken out again, once the text has gone on too far for it.
    """

    def __init__(self, size: int) -> None:
        self.value = [NO_CHAIN] * (size + 1)
        self.best = [NO_CHAIN] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        place += 1
        self.value[place] = value
        while place < len(self.best):
            best, below = self.value[place], place - 1
            while below > place - (place & -place):
                best = max(best, self.best[below])
                below -= below & -below
            self.best[place] = best
            place += place & -place

    def within(self, first: int, last: int) -> tuple[float, int]:
        """The best of the places from ``first`` up to, but without, ``last``."""
        found = NO_CHAIN
        while last > first:
            if last - (last & -last) >= first:
                found = max(found, self.best[last])
                last -= last & -last
            else:
                found = max(found, self.value[last])
                last -= 1
        return found


def chain(matches: np.ndarray) -> list[np.ndarray]:
    """Collinear chains of matches, best first, each match in one chain at most.

    A match may follow those that end before it in both texts, by no more than
    ``LONGEST_GAP`` words. It then adds its words less the cost of the gap in either
    text; a chain starts anew where that doesn't pay.
    """
    start, source, length = matches.T
    ends, source_ends = start + length, source + length
    by_source, by_end = np.argsort(source_ends, kind="stable"), np.argsort(ends, kind="stable")
    place = np.empty(len(matches), int)
    place[by_source] = np.arange(len(matches))
    low = np.searchsorted(source_ends[by_source], source - LONGEST_GAP)
    high = np.searchsorted(source_ends[by_source], source, side="right")
    tree, waiting, old = BestNearby(len(matches)), 0, 0
    score, previous = length.astype(float), np.full(len(matches), -1)
    for at in range(len(matches)):
        while ends[by_end[waiting]] <= start[at]:  # its own end comes later, so this stops
            done = by_end[waiting]
            tree.put(int(place[done]), (float(score[done] + GAP_COST * (ends[done] + source_ends[done])), int(done)))
            waiting += 1
        while ends[by_end[old]] < start[at] - LONGEST_GAP:
            tree.put(int(place[by_end[old]]), NO_CHAIN)
            old += 1
        value, before = tree.within(int(low[at]), int(high[at]))
        gain = value - GAP_COST * (start[at] + source[at])
        if gain > 0:
            score[at] += gain
            previous[at] = before
    chains, used = [], np.zeros(len(matches), dtype=bool)
    for at in np.argsort(-score, kind="stable"):
        links = []
        while at >= 0 and not used[at]:
            used[at] = True
            links.append(at)
            at = previous[at]
        if links:
            chains.append(matches[links[::-1]])
    return chains


def _chain_seeds(table: pa.Table, firsts: pa.Table) -> pa.Table:
    seeds, texts = find_seeds(table)
    ids = document_ids(table)
    short, long = (firsts.filter(pc.equal(firsts["long"], which)) for which in (False, True))
    places = look_up(table, seeds, short)
    if len(long):
        more = find_long_seeds(seeds, places, texts)
        places = Places(*map(np.concatenate, zip(places, look_up(table, more, long), strict=True)))
        seeds = Seeds(*map(np.concatenate, zip(seeds, more, strict=True)))
    later = places.docs < ids[seeds.row]
    (_, row, at, length), source, source_at = seeds.take(later), places.docs[later], places.at[later]
    # A longer seed counts as the short ones that it is made of.
    pieces = length // SEED
    each = np.repeat(np.arange(len(pieces)), pieces)
    ahead = SEED * (np.arange(len(each)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    row, at, source, source_at = row[each], at[each] + ahead, source[each], source_at[each] + ahead
    row, source, matches = merge_matches(row, source, at, source_at)
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (source[1:] != source[:-1])
    low = np.flatnonzero(new)
    high = np.append(low[1:], len(row))[:len(low)]
    if len(low):  # no chain reaches farther than all matches with a partner, in either text
        reach = np.minimum(*(np.maximum.reduceat(matches[:, side] + matches[:, 2], low) - np.minimum.reduceat(matches[:, side], low)
                             for side in (0, 1)))
        low, high = low[reach >= LEAST_CHAIN], high[reach >= LEAST_CHAIN]
    docs, sources, firsts, links, passages = [], [], [], [], []
    for low, high in zip(low.tolist(), high.tolist(), strict=True):
        text, own = texts[row[low]], matches[low:high]
        for found in [own] if high == low + 1 else chain(own):
            (start, source_start, _), (end, source_end, length) = found[0].tolist(), found[-1].tolist()
            if min(end - start, source_end - source_start) + length < LEAST_CHAIN:
                continue
            first = max(0, start - MARGIN)
            docs.append(ids[row[low]])
            sources.append(source[low])
            firsts.append(first)
            links.append(found.tobytes())
            passages.append(text[first:end + length + MARGIN].tobytes())
    return pa.table([pa.array(values, kind) for values, kind in zip(
        (docs, sources, firsts, links, passages), CHAINS.types, strict=True)], schema=CHAINS)


def count_equal(left: np.ndarray, right: np.ndarray) -> int:
    """Words of the longest common subsequence of two short gaps."""
    if len(left) == len(right) and (equal := int((left == right).sum())) >= len(left) - 1:
        return equal
    above = np.zeros(len(right) + 1, int)
    for word in left:
        row = above.copy()
        row[1:] = np.maximum(row[1:], above[:-1] + (right == word))
        above = np.maximum.accumulate(row)
    return int(above[-1])


def extend(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike, word by word, and how many of these words are equal."""
    size = min(len(left), len(right))
    same = left[:size] == right[:size]
    if not same.any():
        return 0, 0
    equal = np.append(0, np.cumsum(same))
    reach = int((2 * equal - np.arange(size + 1)).argmax())
    return reach, int(equal[reach])


def align_chain(passage: np.ndarray, source: np.ndarray, matches: np.ndarray) -> tuple[int, int, int, int, int]:
    """Start and end in the passage, start and end in the source, and equal words, of a chain filled in.

    Gaps between matches are aligned; beyond the ends the texts are followed
    while most words are equal.
    """
    start, source_start, _ = matches[0]
    before, equal = extend(passage[:start][::-1], source[:source_start][::-1])
    end, source_end = start, source_start
    for at, source_at, length in matches:
        equal += count_equal(passage[end:at], source[source_end:source_at]) + length
        end, source_end = at + length, source_at + length
    after, more = extend(passage[end:], source[source_end:])
    return start - before, end + after, source_start - before, source_end + after, equal + more


def _align(table: pa.Table, chains: pa.Table) -> pa.Table:
    texts = {}
    wanted = set(chains["source_id"].to_pylist())
    for rows, data, offsets in text_blocks(table):
        tokens, firsts = words(data, offsets)
        for row, doc_id in enumerate(table["doc_id"][rows.start:rows.stop].to_pylist()):
            if doc_id in wanted:
                texts[doc_id] = tokens[firsts[row]:firsts[row + 1]].astype(np.uint32)
    out = []
    for found in chains.to_pylist():
        matches = np.frombuffer(found["matches"], np.int64).reshape(-1, 3) - [found["first_word"], 0, 0]
        start, end, source_start, source_end, equal = align_chain(
            np.frombuffer(found["words"], np.uint32), texts[found["source_id"]], matches)
        share = equal / max(end - start, source_end - source_start)
        if end - start >= LEAST_WORDS and share >= LEAST_EQUAL:
            out.append({"doc_id": found["doc_id"], "first_word": int(found["first_word"] + start),
                        "last_word": int(found["first_word"] + end - 1), "source_id": found["source_id"],
                        "source_first_word": int(source_start), "equal_share": float(share)})
    return pa.Table.from_pylist(out, RESULT)


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of 50 words or more that an earlier document (by id) holds, too.

    One row per passage: ``doc_id, first_word, last_word`` (space-separated words
    from 0), ``source_id, source_first_word`` and ``equal_share``, the share of
    equal words after alignment (0.75 or more). A passage is traced to the first
    documents of its seeds, short and long, not to every copy. Documents that repeat nothing have
    no row. Rows without an id or text are left out; rows of one id don't repeat
    each other, and give their passages each.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    chunks = count_chunks(docs)
    parts = 2 * chunks
    texts = deal(docs, chunks, "doc_id", "text").groupBy("chunk")
    seeds = texts.applyInArrow(lambda table: _send_seeds(table, parts), ddl(SENT))
    firsts = seeds.groupBy("part").applyInArrow(_trace_seeds, ddl(FIRSTS))
    longer = texts.cogroup(firsts.groupBy("chunk")).applyInArrow(
        lambda table, found: _send_long_seeds(table, found, parts), ddl(SENT))
    more = longer.groupBy("part").applyInArrow(_trace_seeds, ddl(FIRSTS))
    answers = firsts.withColumn("long", F.lit(False)).union(more.withColumn("long", F.lit(True)))
    chains = texts.cogroup(answers.groupBy("chunk")).applyInArrow(_chain_seeds, ddl(CHAINS))
    to_source = chains.withColumn("chunk", chunk_of("source_id", chunks))
    return texts.cogroup(to_source.groupBy("chunk")).applyInArrow(_align, ddl(RESULT))
