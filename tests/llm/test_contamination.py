"""Verbatim and edited items are found where they were put; nothing else is."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm.contamination import GAP, MATCH, MISMATCH, SeedIndex, _find_leaks, align, find_leaks
from tests.llm.conftest import prose


def score_by_hand(item, passage):
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (MATCH if a == b else MISMATCH), table[i - 1][j] + GAP,
                              table[i][j - 1] + GAP)
    return max(map(max, table))


def test_alignment_matches_the_full_table():
    rng = random.Random(2)
    for _ in range(200):
        item, passage = ([rng.randrange(5) for _ in range(rng.randrange(1, 14))] for _ in range(2))
        assert align(np.array(item), np.array(passage))[0] == score_by_hand(item, passage)


@pytest.mark.parametrize("block_items", [1000, 7])
def test_leaks_are_found_with_their_place(spark, make_docs, odd_rows, block_items):
    rng = random.Random(3)
    items = [(i, prose(7000 + i, 40)) for i in range(30)] + [(90, None), (91, ""), (92, "of the"), (93, prose(7000, 40))]
    rows, expected = list(odd_rows), set()
    for i, text in items[:30]:
        words = text.split()
        for at in rng.sample(range(40), i % 8):
            words[at] = "changed"
        copy = " ".join(words[:20] + ["added"] * (i % 3) + words[20:])
        rows.append((100 + i, f"{prose(i, 50)} {copy.upper()}, {prose(i + 50, 90)}"))
        expected.add((100 + i, i))
    rows += [(300 + i, " ".join(rng.sample(items[i][1].split(), 40))) for i in range(20)]  # same words, other order
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(make_docs(rows), frame, block_items).collect()}
    assert set(found) == expected | {(100, 93)}
    assert all(r.score >= 0.5 and 46 <= r.first_word <= 54 and 84 <= r.last_word <= 92 for r in found.values())
    assert (found[100, 0].score, found[100, 0].first_word, found[100, 0].last_word) == (1, 50, 89)


def test_edited_copies_are_found_however_many_there_are(spark, make_docs):
    item = prose(7100, 40)
    edited = " ".join("changed" if at % 5 == 4 else word for at, word in enumerate(item.split()))
    rows = [(0, f"{prose(1, 50)} {item}")] + [(i, f"{prose(i + 1, 50)} {edited} {prose(i + 90, 20)}") for i in range(1, 31)]
    found = find_leaks(make_docs(rows), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(31))


def test_the_search_finds_what_comparing_all_pairs_finds(spark, make_docs):
    rng = random.Random(9)
    opening = "which of the following is"
    items = [(i, f"{opening} {prose(7200 + i, 25)}") for i in range(40)] + [(50 + i, f"{opening} river") for i in range(3)]
    rows = [(0, f"{opening} " * 60)]
    for doc_id in range(1, 60):
        words = rng.choice(items)[1].split()
        for at in rng.sample(range(5, len(words)), min(len(words) - 5, rng.randrange(9))):
            words[at] = f"new{rng.randrange(99)}"
        rows.append((doc_id, f"{prose(doc_id, 30)} {' '.join(words)} {prose(doc_id + 60, 30)}"))
    expected = {(doc_id, item_id) for doc_id, text in rows for item_id, item in items
                if align(*(np.array(t.split()) for t in (item, text)))[0] >= 0.5 * MATCH * len(item.split())}
    found = {(r.doc_id, r.item_id) for r in find_leaks(make_docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()}
    long = {pair for pair in expected if pair[1] < 50}
    assert found <= expected and len(found & long) >= 0.98 * len(long) > 40


def test_a_shared_opening_costs_next_to_nothing():
    opening = "which of the following is"
    ids, texts = list(range(3000)), [f"{opening} {prose(i, 12)}" for i in range(3000)]
    text = " ".join(f"{opening} {prose(i + 5000, 60)}" for i in range(200))
    index = SeedIndex(ids, texts)
    aligned = []
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": [text, f"{text} {texts[7]}"]})
    found = next(_find_leaks(iter([batch]), index, lambda *pair: aligned.append(pair) or align(*pair)))
    assert found["doc_id"].to_pylist() == [2] and found["item_id"].to_pylist() == [7] and len(aligned) < 20


def test_no_items_and_no_documents(spark, make_docs):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    assert find_leaks(make_docs([(1, "one two three four five")]), items.limit(0)).count() == 0
    assert find_leaks(make_docs([]), items).count() == 0
    assert [r.doc_id for r in find_leaks(make_docs([(None, "One two, three four five")] * 2), items).collect()] == [None] * 2
