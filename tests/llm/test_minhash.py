"""Groups equal those of comparing all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ridepulse.llm.blocks import unpack, unpack_sorted
from ridepulse.llm.components import connected_components
from ridepulse.llm.minhash import RARE, _send_shingles, group_documents, least_matches, rare_shingles
from tests.llm.conftest import prose


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_hand(rows):
    sets = {i: shingles(text) for i, text in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {i: new if g == old else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def edited(text, rng, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_all_pairs(make_docs, odd_rows):
    rng, rows = random.Random(8), [row for row in odd_rows if row[0] != 5]
    for group in range(12):
        text = prose(500 + group, 150)
        rows += [(100 * group + k + 20, edited(text, rng, rng.choice([0, 1, 3, 5, 8]))) for k in range(12)]
    rows += [(5000, "A B C D"), (5001, "a b c d e"), (5002, prose(1, 400)), (5003, prose(1, 400).upper())]
    assert sorted(map(tuple, group_documents(make_docs(rows)).collect())) == by_hand(rows)


@pytest.mark.parametrize("rows, expected", [
    ([], []), ([(None, "a b"), (None, None)], [(None, True)] * 2),
    ([(1, "x y z"), (1, "x y z"), (None, "x y z")], [(1, False), (1, True), (1, True)])])
def test_tiny_tables(make_docs, rows, expected):
    found = [(r.component_id, r.kept) for r in group_documents(make_docs(rows)).collect()]
    assert sorted(found, key=str) == expected


def test_a_shingle_of_every_text_is_sent_a_few_times_only():
    texts = [f"one line that all have {prose(i, 20)}" for i in range(400)]
    batches = [pa.RecordBatch.from_pydict({"doc_id": ids, "component": ids, "text": texts[ids[0]:ids[-1] + 1]})
               for ids in (range(200), range(200, 400))]
    sent = list(_send_shingles(iter(batches), 3, RARE))
    keys = np.concatenate([unpack_sorted(row) for batch in sent for row in batch["keys"].to_pylist()])
    nodes = [len(unpack(row, np.int64)) for batch in sent for row in batch["nodes"].to_pylist()]
    counts = np.unique(keys, return_counts=True)[1]
    assert counts.max() == RARE + 1 and sum(nodes) == len(keys) and len(counts) > 400 * 19


def test_rare_shingles_match_a_count_by_hand(spark):
    texts = {i: f"{'one line that all have' if i % 5 else ''} {prose(i % 45, 9)}" for i in range(150)}
    holders = {}
    for i, text in texts.items():
        for shingle in shingles(text):
            holders.setdefault(shingle, set()).add(i)
    for limit in (1, 3):
        rare = [own for own in holders.values() if len(own) <= limit]
        expected = {(i, i, n) for i in texts if (n := sum(i in own for own in rare))}
        expected |= {(a, b, 0) for own in rare for a in own for b in own if a < b}
        frame = spark.createDataFrame([(i, i, text) for i, text in texts.items()], "doc_id long, component long, text string")
        assert {tuple(row) for row in rare_shingles(frame.repartition(2), limit).collect()} == expected


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (300, 299)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 140), 100), 299: 299, 300: 299}


def test_sure_mismatches_are_given_up_and_close_pairs_are_not():
    assert all(0.3 * n < least < 0.7 * n for n, least in least_matches().items())
