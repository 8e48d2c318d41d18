"""Near-duplicate groups by MinHash, with sequential Bayesian verification.

Each document's set of five-word shingles is sketched by 200 minimum hashes.
Documents that agree in all five hashes of one of 40 bands are candidates: at
similarity 0.75 all but 3 in 100,000 pairs are. A candidate pair's sketches are
then compared batch by batch, and the pair is given up as soon as the matches
so far leave almost no chance that it is similar enough. Survivors are
confirmed on the full shingle sets.

Groups are needed, not all pairs. Documents with equal sets are one node. In
every bucket the others are first compared with one pivot only, the node with the
fewest shingles of its own, which is the least edited copy. Pairs that are then
still in different groups are compared if they share a rare shingle. Pairs that
share none can be similar only if both have few rare ones, and a bound on their
similarity rules most of them out, however large their group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.blocks import blocks, mix, pack, pack_sorted, powers, text_bytes, unpack, unpack_sorted, words
from ridepulse.llm.components import connected_components
from ridepulse.llm.exchange import count_chunks, to_parts
from ridepulse.session import written

SHINGLE, SIMILAR = 5, 75  # words; percent
BANDS, ROWS = 40, 5
#: Hashes compared at a time, and the chance at which a pair is given up.
BATCH, MISS = 40, 1e-6

#: Documents that may share a rare shingle.
RARE = 16

SENT_SHINGLES = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("nodes", pa.binary()),
                           ("components", pa.binary())])
FOUND = pa.schema([("chunk", pa.int32()), ("found", pa.binary())])
RARE_SHINGLES = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("n", pa.int64())])
_FACTORS = np.random.default_rng(75).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32) | np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending fingerprints.

    A text of fewer than five words has one shingle, its whole word sequence;
    one without words has none.
    """
    found, firsts = words(data, offsets)
    weights = powers(SHINGLE + 1, 0x9E3779B97F4A7C15)
    spread = np.concatenate([found, np.zeros(SHINGLE, np.uint64)])
    codes = mix(sum(spread[k:k + len(found)] * weights[k + 1] for k in range(SHINGLE)))
    sets = []
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= SHINGLE:
            sets.append(np.unique(codes[first:last - SHINGLE + 1]))
        else:
            short = found[first:last]
            sets.append(mix((short * weights[1:len(short) + 1]).sum(keepdims=True) + np.uint64(len(short)))
                        if len(short) else codes[:0])
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """A row of minimum hashes per non-empty set."""
    codes = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(codes * factor + shift, starts) for factor, shift in _FACTORS.T], axis=1)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for start, stop in blocks(offsets):
            sets = shingle_sets(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
            filled = [at for at, codes in enumerate(sets) if len(codes)]
            sketches, bands, marks = [None] * len(sets), [None] * len(sets), [None] * len(sets)
            if filled:
                hashes = sketch([sets[at] for at in filled])
                grouped = hashes.reshape(-1, BANDS, ROWS).astype(np.uint64) @ powers(ROWS + 1, 0xD6E8FEB86659FD93)[1:]
                grouped = mix(grouped + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                for at, row, band in zip(filled, hashes.astype(np.uint8), grouped, strict=True):
                    sketches[at], bands[at] = row.tobytes(), band
                    codes = sets[at]  # two sums over differently scrambled shingles tell sets apart
                    marks[at] = np.array([codes.sum(), mix(codes).sum()]).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][start:stop], pa.array([len(codes) for codes in sets], pa.int64()),
                 pa.array(marks, pa.binary()), pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "sketch", "bands"])


@cache
def least_matches() -> dict[int, int]:
    """By number of hashes compared, the matches below which a pair is given up.

    Any similarity is equally likely at first. Hashes are compared by their last
    byte, so one in 256 different ones matches too.
    """
    similarity = (np.arange(20000) + 0.5) / 20000
    match = similarity + (1 - similarity) / 256
    bounds = {}
    for compared in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(compared + 1):
            log_chance = matches * np.log(match) + (compared - matches) * np.log(1 - match)
            chance = np.exp(log_chance - log_chance.max())
            if chance[similarity >= SIMILAR / 100].sum() >= MISS * chance.sum():
                bounds[compared] = matches
                break
    return bounds


def _give_up_unlikely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(len(batch), -1)
                         for name in ("sketch_a", "sketch_b"))
        alive, matches = np.arange(len(batch)), np.zeros(len(batch), int)
        for compared, least in least_matches().items():
            now = slice(compared - BATCH, compared)
            matches = matches + (first[alive, now] == second[alive, now]).sum(axis=1)
            alive, matches = alive[matches >= least], matches[matches >= least]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, len(whole), 64):
            batch = whole.slice(at, 64)
            first, second = (shingle_sets(*text_bytes(batch[name])) for name in ("text_a", "text_b"))
            similar = []
            for left, right in zip(first, second, strict=True):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                similar.append(100 * shared >= SIMILAR * (len(left) + len(right) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))


def confirm_pairs(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    def with_both(frame: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            frame = frame.join(table.select(F.col("doc_id").alias(side), F.col(column).alias(f"{column}_{side}")), side)
        return frame

    likely = with_both(pairs, sketches, "sketch").mapInArrow(_give_up_unlikely, pairs.schema)
    return with_both(likely, texts, "text").mapInArrow(_confirm, pairs.schema)


def group_documents(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates: ``doc_id, n_shingles, component_id, kept`` per document.

    Documents are linked if their sets of five-word shingles (lower-cased A-Z)
    have a Jaccard similarity of 0.75 or more. ``component_id`` is the smallest id
    that can be reached over links, and that document is ``kept``. A text of
    fewer than five words is one shingle; null and empty texts are linked with
    nothing. Repeated rows of one id share its fate. A row without an id joins
    documents of equal set and is otherwise kept, with a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = written(docs.mapInArrow(
        _sketch_batches, "doc_id long, n_shingles long, same binary, sketch binary, bands array<long>"), "sketches")
    # Written, so that the join below can split a set that very many documents have.
    sets = written(sketches.where("n_shingles > 0").groupBy("n_shingles", "same").agg(F.min("doc_id").alias("node"))
                   .where("node IS NOT NULL"), "sets")
    members = written(sketches.select("doc_id", "n_shingles", "same").join(sets, ["n_shingles", "same"], "left")
                      .select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "members")
    nodes = sketches.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")

    banded = nodes.select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.explode("bands").alias("band"))
    full = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = written(banded.join(full, "band"), "buckets")
    near = buckets.select(F.col("node").alias("doc_id")).distinct()
    texts = written(docs.join(near, "doc_id", "left_semi"), "candidate-texts")
    own = rare_shingles(texts.withColumn("component", F.col("doc_id")), 1).select("node", F.col("n").alias("own"))
    buckets = written(buckets.join(own, "node", "left").fillna(0, "own"), "buckets")
    sketches = written(nodes.select("doc_id", "sketch").join(near, "doc_id", "left_semi"), "candidate-sketches")

    pairs = written(pivot_pairs(buckets), "pairs")
    links = written(confirm_pairs(pairs, sketches, texts), "links")
    groups = written(connected_components(links), "groups")
    others = remaining_pairs(buckets, groups, texts).join(pairs, ["a", "b"], "left_anti")
    more = confirm_pairs(written(others, "pairs"), sketches, texts)
    groups = written(connected_components(links.union(more)), "groups")
    return (members.join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of every node of a bucket with the bucket's pivot."""
    order = F.struct(F.col("own") / F.col("size"), F.xxhash64("node"), "node")
    pivots = buckets.groupBy("band").agg(F.min(order).alias("pivot"))
    return (buckets.join(pivots.select("band", F.col("pivot.node").alias("pivot")), "band").where("node != pivot")
            .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct())


def _send_shingles(batches: Iterator[pa.RecordBatch], parts: int, limit: int) -> Iterator[pa.RecordBatch]:
    """The shingles of all texts, packed by part.

    If more than ``limit`` texts of a block have a shingle, ``limit + 1`` of them already
    prove that it isn't rare. The others, and those of later blocks, don't send it.
    """
    common = np.zeros(1, np.uint64)
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        for start, stop in blocks(offsets):
            sets = shingle_sets(data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start])
            codes, sizes = np.concatenate(sets), [len(own) for own in sets]
            order = np.argsort(codes)
            ascending = codes[order]
            place = np.arange(len(codes)) - np.searchsorted(ascending, ascending)
            known = common[np.searchsorted(common, ascending, side="right") - 1] == ascending
            common = np.union1d(common, ascending[place == limit])
            order = order[(place <= limit) & ~known]
            columns = {name: (np.repeat(batch[column].to_numpy()[start:stop], sizes)[order], pack)
                       for name, column in (("nodes", "doc_id"), ("components", "component"))}
            yield from to_parts(start, codes[order], parts, {"keys": (codes[order], pack_sorted), **columns},
                                SENT_SHINGLES).to_batches()


def _find_rare(table: pa.Table, limit: int, chunks: int) -> pa.Table:
    codes = np.concatenate([unpack_sorted(keys) for keys in table["keys"].to_pylist()])
    nodes, components = (np.concatenate([unpack(part, np.int64) for part in table[name].to_pylist()])
                         for name in ("nodes", "components"))
    order = np.argsort(codes, kind="stable")
    codes, nodes, components = codes[order], nodes[order], components[order]
    _, number, counts = np.unique(codes, return_inverse=True, return_counts=True)
    rare = counts[number] <= limit
    codes, nodes, components = codes[rare], nodes[rare], components[rare]
    node, n = np.unique(nodes, return_counts=True)
    found = [np.column_stack([node, node, n])]
    for step in range(1, min(limit, len(codes))):
        both = np.flatnonzero((codes[step:] == codes[:-step]) & (components[step:] != components[:-step]))
        pairs = np.unique(np.sort(np.column_stack([nodes[both], nodes[both + step]]), axis=1), axis=0)
        found.append(np.column_stack([pairs, np.zeros(len(pairs), np.int64)]))
    found = np.concatenate(found)
    chunk = found[:, 0] % chunks
    filled = np.unique(chunk)
    return pa.table({"chunk": pa.array(filled, pa.int32()),
                     "found": pa.array([pack(found[chunk == own].reshape(-1)) for own in filled], pa.binary())}, schema=FOUND)


def _merge_rare(table: pa.Table) -> pa.Table:
    """One row per text or pair from what all parts found of a chunk of texts."""
    found = np.concatenate([unpack(part, np.int64) for part in table["found"].to_pylist()]).reshape(-1, 3)
    both, at = np.unique(found[:, :2], axis=0, return_inverse=True)
    n = np.bincount(at.reshape(-1), found[:, 2], len(both)).astype(np.int64)
    return pa.table({"node": both[:, 0].copy(), "other": both[:, 1].copy(), "n": n}, schema=RARE_SHINGLES)


def rare_shingles(texts: DataFrame, limit: int) -> DataFrame:
    """Shingles that at most ``limit`` of the texts have: ``node, other, n``.

    Rows with ``node = other`` count a text's rare shingles. The others are pairs
    of different components that share one (``n`` is 0).
    """
    parts = count_chunks(texts)
    sent = texts.mapInArrow(lambda batches: _send_shingles(batches, parts, limit),
                            "part int, chunk int, keys binary, nodes binary, components binary")
    found = sent.groupBy("part").applyInArrow(lambda table: _find_rare(table, limit, parts), "chunk int, found binary")
    return found.groupBy("chunk").applyInArrow(_merge_rare, "node long, other long, n long")


def remaining_pairs(buckets: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs ``a < b`` in different groups that share a bucket or a rare shingle and may be similar enough.

    Two sets that share no rare shingle have at most ``common`` shingles of each
    in common. That bounds the similarity of a pair, and of a node with the
    smallest set of its bucket.
    """
    buckets = (buckets.join(groups, "node", "left")
               .select("band", "node", "size", F.coalesce("component", "node").alias("component")))
    mixed = (buckets.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                         F.min("size").alias("smallest")).where("low < high"))
    buckets = written(buckets.join(mixed.select("band", "smallest"), "band"), "open-buckets")
    nodes = buckets.select(F.col("node").alias("doc_id"), "component").distinct()
    rare = written(rare_shingles(texts.join(nodes, "doc_id"), RARE), "rare-shingles")
    counts = rare.where("node = other").select("node", F.col("n").alias("rare"))
    left = (buckets.join(counts, "node", "left").withColumn("common", F.col("size") - F.coalesce("rare", F.lit(0)))
            .where(f"100 * common >= {SIMILAR} * (size + greatest(smallest, common) - common)")
            .select("band", "node", "size", "common", "component"))
    right = left.select("band", *[F.col(name).alias(f"other_{name}") for name in ("node", "size", "common", "component")])
    shared = "least(common, other_common)"
    alike = left.join(right, (left["band"] == right["band"]) & F.expr(
        f"node < other_node AND component != other_component AND "
        f"100 * {shared} >= {SIMILAR} * (size + other_size - {shared})"))
    return (alike.select(F.col("node").alias("a"), F.col("other_node").alias("b"))
            .union(rare.where("node != other").select("node", "other")).distinct())
