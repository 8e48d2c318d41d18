"""Removed bytes equal those of a search through all 50-byte strings."""

from __future__ import annotations

import random

import pytest

from ridepulse.llm import suffixes
from ridepulse.llm.suffixes import LENGTH, remove_repeats
from tests.llm.conftest import prose


def by_hand(rows):
    first, texts = {}, [(i, (text or "").encode()) for i, text in rows]
    for i, text in texts:
        for at in range(len(text) - LENGTH + 1):
            window = text[at:at + LENGTH]
            first[window] = min(i, first.get(window, i))
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - LENGTH + 1):
            if first[text[at:at + LENGTH]] < i:
                gone[at:at + LENGTH] = [True] * LENGTH
        yield (i, len(text), sum(gone), sum(gone[at] and not (at and gone[at - 1]) for at in range(len(text))),
               bytes(byte for byte, out in zip(text, gone, strict=True) if not out))


def found(docs):
    return sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs).collect())


@pytest.mark.parametrize("chunks", [1, 7])
def test_removal_matches_a_full_search(make_docs, odd_rows, monkeypatch, chunks):
    monkeypatch.setattr(suffixes, "count_chunks", lambda docs: chunks)
    rng = random.Random(4)
    passages = [prose(i, 12)[:rng.choice([49, 50, 51, 75, 200])] for i in range(12)] + ["ab" * 60, "z" * 130, "é" * 40]
    rows = [(i, " ".join(rng.choice([rng.choice(passages), prose(1000 + 9 * i + k, 8)]) for k in range(6)))
            for i in range(50, 170)]
    rows += [(i, text) for i, text in odd_rows if i != 5] + [(400, rows[3][1]), (401, rows[3][1][7:-9])]
    assert found(make_docs(rows)) == sorted(by_hand(rows))


def test_repeated_rows_stay_and_columns_are_carried(make_docs):
    docs = make_docs([(3, prose(1, 40)), (3, prose(1, 40)), (None, prose(2, 40)), (9, prose(2, 40))])
    rows = remove_repeats(docs, "lang", "chunk").collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0, r.carried.lang) for r in rows) == [
        (0, False, "en"), (3, False, "en"), (3, False, "en"), (9, True, "en")]
    assert remove_repeats(make_docs([])).count() == 0
