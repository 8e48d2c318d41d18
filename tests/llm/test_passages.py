"""Repeated passages are found with their place, also when edited; unrelated texts are left alone."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ridepulse.llm import passages
from ridepulse.llm.passages import GAP_COST, LONGEST_GAP, align_chain, chain, find_repeats
from tests.llm.conftest import prose


def best_by_hand(matches):
    """The score of the best chain, trying every earlier match as the one before."""
    scores = []
    for start, source, length in matches:
        gains = [score - GAP_COST * (start - a - n + source - b - n) for score, (a, b, n) in zip(scores, matches, strict=False)
                 if 0 <= start - a - n <= LONGEST_GAP and 0 <= source - b - n <= LONGEST_GAP]
        scores.append(length + max([0, *gains]))
    return max(scores)


@pytest.mark.parametrize("reach", [100, 200, 600])
def test_chains_are_the_best_there_are(reach):
    rng = random.Random(reach)
    for _ in range(100):
        matches = np.array(sorted({(rng.randrange(reach), rng.randrange(reach), rng.choice([5, 9, 40])) for _ in range(30)}))
        links = chain(matches)[0]
        gaps = links[1:, :2] - links[:-1, :2] - links[:-1, 2:]
        assert gaps.min(initial=0) >= 0 and gaps.max(initial=0) <= LONGEST_GAP
        assert links[:, 2].sum() - GAP_COST * gaps.sum() == pytest.approx(best_by_hand(matches.tolist()))


def test_a_long_repeat_before_doesnt_hide_a_shorter_edited_one(make_docs):
    source = prose(31, 600).split()
    edited = [*source[400:428], "edit1", *source[429:459]]
    rows = [(1, " ".join(source)), (2, " ".join([*source[:200], *prose(32, 100).split(), *edited, *prose(33, 50).split()]))]
    found = sorted((r.first_word, r.last_word) for r in find_repeats(make_docs(rows)).collect())
    assert found == [(0, 199), (300, 358)]


def test_alignment_fills_gaps_and_ends():
    source = np.arange(100)
    passage = np.concatenate([[900, 901], source[10:30], [950, 951], source[31:60], [902]])
    found = align_chain(passage, source, np.array([[5, 13, 8], [40, 47, 6]]))
    assert found == (2, 53, 10, 60, 49)


@pytest.mark.parametrize("chunks", [1, 9])
def test_repeats_are_found_where_they_are(make_docs, odd_rows, monkeypatch, chunks):
    monkeypatch.setattr(passages, "count_chunks", lambda docs: chunks)
    rng, rows, expected = random.Random(6), [row for row in odd_rows if row[0] in (1, 2, 3, 4, 8, 9)], {}
    for number in range(25):
        passage = prose(900 + number, 70).split()
        for copy in range(4):
            words = list(passage)
            for at in rng.sample(range(70), copy * 2):
                words[at] = f"new{rng.randrange(999)}"
            doc_id = 1000 * copy + number + 100
            rows.append((doc_id, f"{prose(doc_id * 3, 40)} {' '.join(words)} {prose(doc_id * 3 + 1, 30)}"))
            if copy:
                expected[doc_id] = 40
    rows += [(9000, rows[6][1]), (9001, prose(77, 49)), (9002, prose(77, 49))]
    expected |= {9000: 0}
    found = find_repeats(make_docs(rows)).collect()
    assert {r.doc_id for r in found} == set(expected)
    for doc_id, first in expected.items():
        best = max((r for r in found if r.doc_id == doc_id), key=lambda r: r.last_word - r.first_word)
        assert abs(best.first_word - first) <= 8 and best.last_word - best.first_word >= 55
        assert best.source_id < doc_id and best.equal_share >= 0.75


def test_a_passage_made_of_older_pieces_meets_its_source(make_docs):
    first, second = prose(501, 40), prose(502, 40)
    rows = [(1, f"{prose(1, 40)} {first} {prose(2, 40)}"), (2, f"{prose(3, 40)} {second} {prose(4, 40)}"),
            (3, f"{prose(5, 40)} {first} {second} {prose(6, 40)}"), (4, f"{prose(7, 30)} {first} {second} {prose(8, 30)}")]
    found = [r for r in find_repeats(make_docs(rows)).collect() if r.last_word - r.first_word >= 75]
    assert [(r.doc_id, r.source_id) for r in found] == [(4, 3)]
    assert abs(found[0].first_word - 30) <= 3 and abs(found[0].source_first_word - 40) <= 3


def test_tiny_tables(make_docs):
    assert find_repeats(make_docs([])).count() == 0
    assert find_repeats(make_docs([(None, prose(1, 90)), (1, prose(1, 90)), (1, prose(1, 90))])).count() == 0


def test_nearly_all_edited_repeats_are_found(make_docs):
    """Against a comparison of all pairs of documents, word by word along every diagonal."""
    rng, rows = random.Random(12), []
    shared = [prose(700 + number, 60).split() for number in range(12)]
    for doc_id in range(120):
        words = prose(doc_id + 3000, 30).split()
        for passage in rng.sample(shared, rng.choice([0, 1, 2])):
            copy = [f"new{rng.randrange(999)}" if rng.random() < 0.05 else word for word in passage]
            words += copy + prose(doc_id + 4000 + len(words), 30).split()
        rows.append((doc_id, " ".join(words)))
    texts = {doc_id: np.array(text.split()) for doc_id, text in rows}
    expected = set()
    for doc_id, text in texts.items():
        for other in range(doc_id):
            for shift in range(50 - len(text), len(texts[other]) - 49):
                low, high = max(0, -shift), min(len(text), len(texts[other]) - shift)
                equal = np.append(0, np.cumsum(text[low:high] == texts[other][low + shift:high + shift]))
                for at in np.flatnonzero(equal[50:] - equal[:-50] >= 45):
                    expected.add((doc_id, (low + int(at) + 25) // 90))
    found = {(r.doc_id, middle // 90) for r in find_repeats(make_docs(rows)).collect() for middle in range(r.first_word + 20, r.last_word - 19)}
    assert len(expected) > 50 and len(expected & found) >= 0.95 * len(expected)


def test_a_very_long_text_repeats_another(make_docs):
    long = prose(5, 60_000)
    found = find_repeats(make_docs([(1, long), (2, f"{prose(6, 40)} {long}"), (3, None), (4, "")])).collect()
    assert [(r.doc_id, r.source_id, r.first_word, r.last_word) for r in found] == [(2, 1, 40, 60_039)]
