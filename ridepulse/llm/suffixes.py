"""Exact removal of passages that an earlier document already holds.

Suffixes are sorted into buckets only as deep as the passage length (50 bytes),
by refining bucket identifiers. Suffixes that share their first bytes share a
bucket; pairing a suffix's bucket with the bucket at a later offset tells
suffixes apart to twice the depth, and each deeper identifier is used again for
the next. Three things keep this small enough to shuffle:

* Of the suffixes in any 50 bytes only one, that with the smallest 24-byte
  bucket, stands for the passage. Equal passages choose equal buckets.
* Neighbouring passages with the same choice travel as one run, under the
  identifier of the whole run. A run that an earlier document holds is removed
  as it is.
* Only where one 24-byte bucket holds different runs, as at the ends of a
  shared passage, are the runs taken apart into single passages.

Identifiers are 64-bit fingerprints. Runs have to agree in their bucket's and in
48 bits of their own, which leaves two bytes less to shuffle for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridepulse.llm.blocks import mix, pack, pack_sorted, pair, unpack, unpack_sorted
from ridepulse.llm.exchange import count_chunks, deal, parts_for, text_blocks, to_parts

#: Bytes of a passage, and of the buckets that stand for passages.
LENGTH, DEPTH = 50, 24
WINDOWS = LENGTH - DEPTH + 1

_BYTE_BUCKETS = mix(np.arange(1, 257, dtype=np.uint64))
UNIQUE, EARLIER, MIXED = 0, 1, 2

SENT_RUNS = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("buckets", pa.binary()), ("runs", pa.binary()),
                       ("docs", pa.binary())])
ANSWERS = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("answers", pa.binary())])
SENT_PASSAGES = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()),
                           ("starts", pa.binary()), ("stops", pa.binary())])
SPANS = pa.schema([("chunk", pa.int32()), ("docs", pa.binary()), ("starts", pa.binary()), ("stops", pa.binary())])


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'int' if field.type == pa.int32() else 'binary'}" for field in schema)


def refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Deeper identifiers: each suffix's bucket with the bucket ``offset`` bytes later."""
    if len(buckets) <= offset:
        return buckets[:0]
    deeper = buckets[:-offset] * np.uint64(0x9E3779B97F4A7C15) + buckets[offset:]
    deeper ^= deeper >> np.uint64(32)
    deeper *= np.uint64(0xD6E8FEB86659FD93)
    deeper ^= deeper >> np.uint64(29)
    return deeper


def identify(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers to depth ``DEPTH`` and ``LENGTH`` of all suffixes that are long enough."""
    buckets = refine(refine(refine(_BYTE_BUCKETS[data], 1), 2), 4)  # 8 bytes deep
    sixteen = refine(buckets, 8)
    return refine(sixteen, DEPTH - 16), refine(refine(sixteen, 16), LENGTH - 32)


def smallest(buckets: np.ndarray) -> np.ndarray:
    """The smallest of ``WINDOWS`` neighbouring buckets, from each position on."""
    width, least = 1, buckets
    while 2 * width <= WINDOWS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    return np.minimum(least[:len(buckets) - WINDOWS + 1], least[WINDOWS - width:])


def find_runs(table: pa.Table) -> dict[str, np.ndarray]:
    """Runs of passages of a chunk: bucket, run identifier, document, and first and last passage start.

    ``passages`` has the identifiers of every passage, one block after another,
    and ``at`` where a run's begin in it.
    """
    docs, parts, done = document_ids(table), [], 0
    passages = [np.zeros(0, np.uint64)]
    for rows, data, offsets in text_blocks(table):
        if len(data) < LENGTH:
            continue
        buckets, deep = identify(data)
        least = smallest(buckets)
        whole = np.ones(len(deep), dtype=bool)  # passages that end in the document they start in
        for end in offsets[1:-1]:
            whole[max(0, end - LENGTH + 1):end] = False
        same = whole[1:] & whole[:-1] & (least[1:] == least[:-1])
        first = np.flatnonzero(whole & ~np.concatenate([[False], same]))
        last = np.flatnonzero(whole & ~np.concatenate([same, [False]]))
        pieces = (last - first) // WINDOWS + 1  # repeated bytes make long runs; these are cut
        if len(first) and pieces.max() > 1:
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = np.repeat(first, pieces) + number * WINDOWS
            last = np.minimum(np.repeat(last, pieces), first + WINDOWS - 1)
        row = np.searchsorted(offsets, first, side="right") - 1
        parts.append((mix(least[first]),
                      (pair(deep[first], deep[last]) + (last - first).astype(np.uint64)) >> np.uint64(16),
                      docs[rows][row], first - offsets[row], last - offsets[row], first + done))
        passages.append(deep)
        done += len(deep)
    columns = map(np.concatenate, zip(*parts, strict=True)) if parts else [np.zeros(0, np.uint64)] * 2 + [
        np.zeros(0, np.int64)] * 4
    return dict(zip(["bucket", "run", "doc", "first", "last", "at"], columns, strict=True)) | {
        "passages": np.concatenate(passages)}


def document_ids(table: pa.Table) -> np.ndarray:
    """Ids as 64-bit integers; a null id counts as smaller than all others."""
    return table["doc_id"].cast(pa.int64()).fill_null(-2**63).to_numpy()


def first_in_chunk(runs: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct run the row of its smallest document; for each row which distinct run it is."""
    order = np.lexsort((runs["doc"], runs["run"], runs["bucket"]))
    bucket, run = runs["bucket"][order], runs["run"][order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (run[1:] != run[:-1])
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _send_runs(table: pa.Table, parts: int) -> pa.Table:
    runs = find_runs(table)
    first, _ = first_in_chunk(runs)
    bucket = runs["bucket"][first]
    return to_parts(table["chunk"][0].as_py(), bucket, parts, {
        "buckets": (bucket, pack_sorted), "runs": (runs["run"][first], pack), "docs": (runs["doc"][first], pack)},
        SENT_RUNS)


def _answer_runs(table: pa.Table) -> pa.Table:
    """Whether an earlier document has the run, or else whether its bucket holds other runs."""
    sent = [unpack_sorted(part) for part in table["buckets"].to_pylist()]
    bucket = np.concatenate(sent)
    run = np.concatenate([unpack(part, np.uint64) for part in table["runs"].to_pylist()])
    doc = np.concatenate([unpack(part, np.int64) for part in table["docs"].to_pylist()])
    order = np.lexsort((doc, run, bucket))
    bucket, run, doc = bucket[order], run[order], doc[order]
    new_bucket = np.ones(len(order), dtype=bool)
    new_bucket[1:] = bucket[1:] != bucket[:-1]
    new_run = new_bucket.copy()
    new_run[1:] |= run[1:] != run[:-1]
    first_doc = doc[np.flatnonzero(new_run)][np.cumsum(new_run) - 1]
    starts = np.flatnonzero(new_bucket)
    several = np.add.reduceat(new_run.astype(np.int64), starts) > 1
    several &= np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
    answers = np.empty(len(order), np.uint8)
    answers[order] = np.where(doc > first_doc, EARLIER, np.where(several[np.cumsum(new_bucket) - 1], MIXED, UNIQUE))
    split = np.split(answers, np.cumsum([len(part) for part in sent])[:-1])
    return pa.table({"chunk": table["chunk"], "part": table["part"], "answers": pa.array(map(pack, split), pa.binary())},
                    schema=ANSWERS)


def _send_passages(table: pa.Table, answers: pa.Table, parts: int) -> pa.Table:
    """Spans that are settled, and the passages of mixed buckets, each once with its smallest document."""
    chunk, runs = table["chunk"][0].as_py(), find_runs(table)
    first, number = first_in_chunk(runs)
    found = [unpack(part, np.uint8) for part in answers.sort_by("part")["answers"].to_pylist()]
    answer = np.concatenate([np.zeros(0, np.uint8), *found])[number]
    earlier = (runs["doc"] > runs["doc"][first][number]) | (answer == EARLIER)
    mixed = np.flatnonzero(~earlier & (answer == MIXED))
    width = runs["last"][mixed] - runs["first"][mixed] + 1
    step = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
    key = runs["passages"][np.repeat(runs["at"][mixed], width) + step]
    doc, start = np.repeat(runs["doc"][mixed], width), np.repeat(runs["first"][mixed], width) + step
    order = np.lexsort((doc, key))
    key, doc, start = key[order], doc[order], start[order]
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[1:] != key[:-1]
    repeated = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    spans = [np.concatenate(both) for both in (
        (runs["doc"][earlier], doc[repeated]), (runs["first"][earlier], start[repeated]),
        (runs["last"][earlier] + 1, start[repeated] + 1))]
    settled = pa.table({"part": pa.array([-1 - chunk], pa.int32()), "chunk": pa.array([chunk], pa.int32()),
                        "keys": pa.array([None], pa.binary()), **pack_spans(*spans)}, schema=SENT_PASSAGES)
    key, doc, start = key[~repeated], doc[~repeated], start[~repeated]
    asked = to_parts(chunk, key, parts, {"keys": (key, pack_sorted), "docs": (doc, pack), "starts": (start, pack),
                                         "stops": (start[:0], lambda _: b"")}, SENT_PASSAGES)
    return pa.concat_tables([settled, asked])


def pack_spans(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> dict[str, pa.Array]:
    """One row of spans, those that touch or overlap in a document merged."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    if len(doc):
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1])
        at = np.flatnonzero(new)
        doc, start, stop = doc[at], start[at], np.maximum.reduceat(stop, at)
    return {name: pa.array([pack(values)], pa.binary())
            for name, values in (("docs", doc), ("starts", start), ("stops", stop))}


def _answer_passages(table: pa.Table) -> pa.Table:
    if table["part"][0].as_py() < 0:
        return table.select(SPANS.names)
    sent = [unpack_sorted(part) for part in table["keys"].to_pylist()]
    key = np.concatenate(sent)
    doc = np.concatenate([unpack(part, np.int64) for part in table["docs"].to_pylist()])
    start = np.concatenate([unpack(part, np.int64) for part in table["starts"].to_pylist()])
    chunk = np.repeat(table["chunk"].to_numpy(), [len(part) for part in sent])
    order = np.lexsort((doc, key))
    new = np.ones(len(key), dtype=bool)
    new[1:] = key[order][1:] != key[order][:-1]
    repeated = order[doc[order] > doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]]
    rows = []
    for number in np.unique(chunk[repeated]):
        own = repeated[chunk[repeated] == number]
        rows.append(pa.table({"chunk": pa.array([number], pa.int32()),
                              **pack_spans(doc[own], start[own], start[own] + 1)}, schema=SPANS))
    return pa.concat_tables(rows) if rows else SPANS.empty_table()


def widen(gone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Removed bytes, with the rest of every character of which one is removed."""
    character = np.cumsum((text & 0xC0) != 0x80)
    cut = np.zeros(len(text) + 1, dtype=bool)
    cut[character[gone]] = True
    return cut[character]


def _remove(table: pa.Table, spans: pa.Table, whole_characters: bool) -> pa.Table:
    docs = document_ids(table)
    doc, start, stop = (np.concatenate([np.zeros(0, np.int64), *(unpack(x, np.int64) for x in spans[name].to_pylist())])
                        for name in ("docs", "starts", "stops"))
    order = np.argsort(doc, kind="stable")
    doc, start, stop = doc[order], start[order], stop[order]
    low, high = np.searchsorted(doc, docs), np.searchsorted(doc, docs, side="right")
    kept, removed, count = [], [], []
    for rows, data, offsets in text_blocks(table):
        for row, begin, end in zip(range(rows.start, rows.stop), offsets[:-1], offsets[1:], strict=True):
            text = data[begin:end]
            own = slice(low[row], high[row])
            steps = (np.bincount(start[own], minlength=len(text) + 1)[:len(text) + 1]
                     - np.bincount(stop[own] + LENGTH - 1, minlength=len(text) + 1)[:len(text) + 1])
            gone = np.cumsum(steps[:-1]) > 0
            if whole_characters:
                gone = widen(gone, text)
            kept.append(text[~gone].tobytes())
            removed.append(int(gone.sum()))
            count.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
    sizes = np.array([len(text) for text in kept], np.int64) + np.array(removed, np.int64)
    result = {"doc_id": table["doc_id"], "n_bytes": sizes, "n_removed": pa.array(removed, pa.int64()),
              "n_spans": pa.array(count, pa.int64()), "kept": pa.array(kept, pa.binary())}
    return pa.table(result | {name: table[name] for name in table.column_names if name == "carried"})


def remove_repeats(docs: DataFrame, *carried: str, whole_characters: bool = False) -> DataFrame:
    """Every text without the bytes of 50-byte passages that a document of smaller id also holds.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (unbroken removed stretches)
    and ``kept``, the remaining UTF-8 bytes; a cut may split a character, unless
    ``whole_characters`` widens it to the character's ends. All passages are judged on the texts as given. Repeats within one document and
    between rows of equal id stay. A null text counts as empty. Further columns
    that are named come back in the struct ``carried``.
    """
    chunks = count_chunks(docs)
    parts = parts_for(chunks)
    extra = [F.struct(*carried).alias("carried")] if carried else []
    dealt = deal(docs, chunks, "doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), *extra)
    texts = dealt.groupBy("chunk")
    runs = texts.applyInArrow(lambda table: _send_runs(table, parts), ddl(SENT_RUNS))
    answers = runs.groupBy("part").applyInArrow(_answer_runs, ddl(ANSWERS))
    passages = texts.cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda table, found: _send_passages(table, found, parts), ddl(SENT_PASSAGES))
    spans = passages.groupBy("part").applyInArrow(_answer_passages, ddl(SPANS))
    result = T.StructType([docs.schema["doc_id"]])
    for name in ("n_bytes", "n_removed", "n_spans"):
        result.add(name, T.LongType())
    result.add("kept", T.BinaryType())
    if carried:
        result.add(dealt.schema["carried"])
    return texts.cogroup(spans.groupBy("chunk")).applyInArrow(
        lambda table, found: _remove(table, found, whole_characters), result)
