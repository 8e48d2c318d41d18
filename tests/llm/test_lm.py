"""Scores equal those of a model built word by word; it predicts held-out text better than single words."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from ridepulse.llm import lm
from tests.llm.conftest import prose


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), None]


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.mark.parametrize("chunks", [1, 5])
def test_scores_match_a_model_by_hand(make_docs, odd_rows, monkeypatch, chunks):
    monkeypatch.setattr(lm, "count_chunks", lambda docs: chunks)
    learnt = []
    learn = lm.learn_weights
    monkeypatch.setattr(lm, "learn_weights", lambda *a: learnt.append(learn(*a)) or learnt[-1])
    rows = [*odd_rows, *((i, prose(i, 60)) for i in range(20, 120))]
    words, pairs = Counter(), Counter()
    for i, text in rows:
        if not held_out(i):
            found = tokens(text)
            words.update(found)
            pairs.update(zip([None, *found], found, strict=False))
    total, types = sum(words.values()), len(words)
    scores = {r.doc_id: r for r in lm.score_documents(make_docs(rows)).collect()}
    assert np.allclose(learnt[0].sum(axis=1), 1)
    for i, text in rows:
        found, row = tokens(text), scores[i]
        base = sum(math.log10((words[w] + 1) / (total + types + 1)) for w in found)
        score = 0
        for before, w in zip([None, *found], found, strict=False):
            by_pair, by_word, equal = learnt[0][words[before].bit_length()]
            score += math.log10(by_pair * pairs[before, w] / max(words[before], 1) + by_word * words[w] / total
                                + equal / (types + 1))
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            held_out(i), len(found), sum(w in words for w in found), total)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and math.isclose(row.score, score, rel_tol=1e-9)


def test_context_helps_on_held_out_text(make_docs):
    rows = [(i, " ".join(f"w{(i * 7 + k) % 50}" for k in range(80))) for i in range(200)]
    found = [r for r in lm.score_documents(make_docs(rows)).collect() if r.held_out]
    assert sum(r.score for r in found) > 0.5 * sum(r.base_score for r in found)


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a b"), (1, "a b")]])
def test_tiny_tables(make_docs, rows):
    assert lm.score_documents(make_docs(rows)).count() == len(rows)
