"""A bigram language model by deleted interpolation, and the scores of all texts.

Counts come from the training documents. The probability of a word mixes its
relative frequency after the word before, its overall frequency, and an equal
share for every known word. The weights depend on how often the word before
was seen. They are learned by expectation-maximisation on held-out counts:
each training token is predicted from counts that leave this one token out.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.blocks import mix, pack, pack_sorted, pair, unpack, unpack_sorted, words
from ridepulse.llm.exchange import count_chunks, deal, parts_for, text_blocks, to_parts
from ridepulse.session import written

#: Stands for a text's end, and also for what comes before its first word.
END = mix(np.array([1], np.uint64))[0]
#: Held-out counts are grouped in this many steps per doubling before the weights are learned.
STEPS = 4
NONE = 1023
ROUNDS = 50

SENT = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])
TOTALS = pa.schema([("chunk", pa.int32()), ("part", pa.int32()), ("totals", pa.binary()), ("n_types", pa.int64())])
TOKEN_COUNTS = "held_out boolean, n_tokens long, word_counts binary, pair_counts binary, n_types long"


def token_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a chunk's tokens and of its token pairs, and tokens per text.

    A text's tokens are its words and one end. Word keys are even, pair keys odd.
    """
    tokens, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_blocks(table):
        found, firsts = words(data, offsets)
        tokens.append(np.insert(found, firsts[1:], END))
        sizes.append(np.diff(firsts) + 1)
    tokens, sizes = np.concatenate(tokens), np.concatenate(sizes)
    pairs = pair(np.concatenate([[END], tokens[:-1]]).astype(np.uint64), tokens)
    return tokens & ~np.uint64(1), pairs | np.uint64(1), sizes


def _send_counts(table: pa.Table, parts: int) -> pa.Table:
    token, pairs, sizes = token_keys(table)
    training = np.repeat(~table["held_out"].to_numpy(), sizes)
    keys, at = np.unique(np.concatenate([token, pairs]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([training, training]), len(keys)).astype(np.uint32)
    return to_parts(table["chunk"][0].as_py(), keys, parts,
                    {"keys": (keys, pack_sorted), "counts": (counts, pack)}, SENT)


def _add_up(table: pa.Table) -> pa.Table:
    sent = [unpack_sorted(keys) for keys in table["keys"].to_pylist()]
    keys, at = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.concatenate([unpack(counts, np.uint32) for counts in table["counts"].to_pylist()])
    totals = np.bincount(at, counts, len(keys)).astype(np.uint64)
    answers = np.split(totals[at], np.cumsum([len(keys) for keys in sent])[:-1])
    types = np.zeros(len(sent), np.int64)
    types[0] = np.count_nonzero(totals[keys & np.uint64(1) == 0])
    return pa.table({"chunk": table["chunk"], "part": table["part"], "totals": pa.array(map(pack, answers), pa.binary()),
                     "n_types": types}, schema=TOTALS)


def _planes(values: np.ndarray) -> bytes:
    """Counts byte plane by byte plane, without the high planes that are all 0."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return planes[:max(1, 8 - int(np.argmax(planes[::-1].any(axis=1))))].tobytes()


def _from_planes(planes: bytes, count: int) -> np.ndarray:
    full = np.zeros((count, 8), np.uint8)
    found = np.frombuffer(planes, np.uint8).reshape(-1, count)
    full[:, :len(found)] = found.T
    return full.view("<u8").reshape(-1).astype(float)


def _token_counts(batch: pa.RecordBatch):
    """Per row the counts of its tokens and of its pairs."""
    for at in range(0, len(batch), 256):
        part = batch.slice(at, 256)
        for count, *packed in zip(*(part[name].to_pylist() for name in ("n_tokens", "word_counts", "pair_counts")), strict=True):
            yield [_from_planes(planes, count) for planes in packed]


def _look_up(table: pa.Table, totals: pa.Table) -> pa.Table:
    token, pairs, sizes = token_keys(table)
    _, at = np.unique(np.concatenate([token, pairs]), return_inverse=True)
    totals = totals.sort_by("part")
    found = np.concatenate([unpack(part, np.uint64) for part in totals["totals"].to_pylist()])[at]
    ends = np.cumsum(sizes)
    types = np.zeros(len(table), np.int64)
    types[0] = sum(totals["n_types"].to_pylist())
    return pa.table({
        "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": sizes,
        **{name: pa.array([_planes(counts[end - size:end]) for end, size in zip(ends, sizes, strict=True)], pa.binary())
           for name, counts in (("word_counts", found[:len(token)]), ("pair_counts", found[len(token):]))},
        "n_types": types})


def count_tokens(docs: DataFrame) -> DataFrame:
    """Per document the training counts of each of its tokens and of its pair with the token before.

    Needs ``doc_id, text, held_out``. ``n_types`` adds up to the number of
    distinct training tokens.
    """
    chunks = count_chunks(docs)
    parts = parts_for(chunks)
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    dealt = deal(docs, chunks, "doc_id", text, "held_out")
    sent = dealt.groupBy("chunk").applyInArrow(
        lambda table: _send_counts(table, parts), "part int, chunk int, keys binary, counts binary")
    totals = sent.groupBy("part").applyInArrow(_add_up, "chunk int, part int, totals binary, n_types long")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(
        _look_up, f"doc_id {kind}, {TOKEN_COUNTS}")


def contexts(word_counts: np.ndarray) -> np.ndarray:
    """Counts of the token before each; a text's first word follows an end."""
    return np.roll(word_counts, 1)


def bucket(context_counts: np.ndarray) -> np.ndarray:
    """0 for a context never seen, then one bucket per doubling of its count."""
    return np.frexp(context_counts.astype(float))[1]


def _step(chance: np.ndarray) -> np.ndarray:
    """Logarithms in rounded steps, from 0 up; NONE for a chance of 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(chance > 0, np.rint(STEPS * np.log2(chance)) + NONE // 2, NONE).astype(np.int64)


def _held_out_cells(batches):
    """Training tokens predicted without themselves, grouped by context bucket and rounded logarithms."""
    for batch in batches:
        cells = {}
        for word, both in _token_counts(batch):
            before = contexts(word) - 1
            codes = (bucket(before) * (NONE + 1) + _step((both - 1) / np.maximum(before, 1))) * (NONE + 1) + _step(word - 1)
            for code, n in zip(*map(np.ndarray.tolist, np.unique(codes, return_counts=True)), strict=True):
                cells[code] = cells.get(code, 0) + n
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells.keys(), pa.int64()), "n": pa.array(cells.values(), pa.int64())})


def learn_weights(token_counts: DataFrame, n_tokens: int, n_types: int) -> np.ndarray:
    """Weights of (pair, word, equal share) by context bucket.

    The cells that reach the driver are bounded by the rounding, not by the corpus.
    """
    cells = (token_counts.where("NOT held_out").select("n_tokens", "word_counts", "pair_counts")
             .mapInArrow(_held_out_cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    codes, n = cells["cell"].to_numpy(np.int64), cells["n"].to_numpy()
    rest, word_step = np.divmod(codes, NONE + 1)
    at, pair_step = np.divmod(rest, NONE + 1)
    by_pair, by_word = (np.where(step == NONE, 0, np.exp2((step - NONE // 2) / STEPS)) for step in (pair_step, word_step))
    likelihood = np.column_stack([by_pair, by_word / max(n_tokens - 1, 1), np.full(len(n), 1 / (n_types + 1))])
    weights = np.full((65, 3), 1 / 3)
    for _ in range(ROUNDS):
        shares = weights[at] * likelihood
        shares *= (n / shares.sum(axis=1))[:, None]
        # One imagined token for each source keeps every weight above 0.
        expected = np.column_stack([np.bincount(at, share, 65) for share in shares.T]) + 1
        weights = expected / expected.sum(axis=1, keepdims=True)
    weights[0] = [0, weights[0, 1] / weights[0, 1:].sum(), weights[0, 2] / weights[0, 1:].sum()]
    return weights


def _score(batches, weights: np.ndarray, n_tokens: int, n_types: int):
    for batch in batches:
        rows = []
        for word, both in _token_counts(batch):
            before = contexts(word)
            weight = weights[bucket(before)].T
            chance = (weight[0] * both / np.maximum(before, 1) + weight[1] * word / max(n_tokens, 1)
                      + weight[2] / (n_types + 1))
            rows.append((np.count_nonzero(word), np.log10((word + 1) / (n_tokens + n_types + 1)).sum(),
                         np.log10(chance).sum()))
        known, base, score = np.array(rows).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["held_out"], batch["n_tokens"], pa.array(known.astype(np.int64)),
             pa.array(np.full(len(batch), n_tokens), pa.int64()), pa.array(base), pa.array(score)],
            ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text under models of the training documents.

    Held out, and so not counted, are the documents whose id as text has a
    CRC-32 of remainder 2 modulo 7. ``base_score`` is that of single words with
    one added to each count, ``score`` that of the interpolated model;
    ``n_known`` tokens occur in training. A null text counts as empty and still
    has its end token; repeated rows count each. An empty table gives no rows.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    counts = written(count_tokens(docs.select("doc_id", "text", held_out.alias("held_out"))), "token-counts")
    totals = counts.agg(F.sum(F.expr("if(held_out, 0, n_tokens)")), F.sum("n_types")).first()
    n_tokens, n_types = totals[0] or 0, totals[1] or 0
    weights = learn_weights(counts, n_tokens, n_types)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(
        partial(_score, weights=weights, n_tokens=n_tokens, n_types=n_types),
        f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double")
