"""Shards are contiguous in id order, gapless, and nearly equal in bytes."""

from __future__ import annotations

import zlib
from collections import defaultdict

from ridepulse.llm.sharding import assign_shards, write_shards
from tests.llm.conftest import prose


def test_shards_are_balanced_and_gapless(make_docs, odd_rows):
    rows = [*((i, prose(i, 20 + i % 50)) for i in range(100, 700)), *odd_rows[:4], *odd_rows[5:9]]
    found = assign_shards(make_docs(rows), 16).orderBy("doc_id").collect()
    texts = {i: (text or "").encode() for i, text in rows}
    assert [r.doc_id for r in found] == sorted(texts)
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(r)
    assert [r.shard for r in found] == sorted(r.shard for r in found) and set(shards) == set(range(16))
    assert all([r.slot for r in part] == list(range(len(part))) for part in shards.values())
    sizes = [sum(r["size"] for r in part) for part in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in found)


def test_no_rows_repeated_rows_and_null_ids(make_docs):
    assert assign_shards(make_docs([])).count() == 0
    found = assign_shards(make_docs([(None, "a"), (1, "b"), (1, "b"), (2, None)]), 1).collect()
    assert sorted(r.slot for r in found) == [0, 1, 2, 3]
    assert next(r.slot for r in found if r.doc_id is None) == 0


def test_written_shards_hold_their_documents(spark, make_docs, scratch):
    docs = make_docs([(i, prose(i, 10)) for i in range(50)]).select("doc_id", "text")
    assigned = assign_shards(docs, 4)
    write_shards(docs, assigned, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert sorted(map(tuple, back.select("doc_id", "text", "shard").collect())) == sorted(
        map(tuple, docs.join(assigned.select("doc_id", "shard"), "doc_id").collect()))
