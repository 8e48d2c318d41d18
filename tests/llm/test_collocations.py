"""Collocations equal those of counting all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridepulse.llm import collocations
from ridepulse.llm.collocations import find_collocations
from tests.llm.conftest import WORDS


def by_hand(rows, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    result = []
    for lang, count in counts.items():
        candidates = {phrase: n for phrase, n in count.items() if len(phrase) > 1 and n >= 10}
        covered = {part for phrase, n in candidates.items() if len(phrase) == 3
                   for part in (phrase[:2], phrase[1:]) if 100 * n >= 50 * count[part]}
        ranked = []
        for phrase, a in candidates.items():
            if phrase not in covered:
                cuts = [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((10**6 * a * a // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("block, top", [(1 << 20, 2000), (300, 7)])
def test_phrases_match_plain_counts(make_docs, odd_rows, monkeypatch, block, top):
    monkeypatch.setattr(collocations, "AUTOMATON_BYTES", block)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 20_000)
    rng = random.Random(3)
    rows = [*odd_rows, *[(50 + at, "".join(rng.choice([*WORDS[:6], "New York", "Übung macht den", "x\x00y"]) + rng.choice([" ", " ", "\t ", ", ", ".\n"])
                                    for _ in range(200))) for at in range(60)], *[(200, "New York City. hall")] * 12]
    docs = make_docs(rows).withColumn("lang", F.expr("CASE doc_id % 3 WHEN 0 THEN 'en' WHEN 1 THEN 'de' END"))
    langs = {0: "en", 1: "de"}
    found = sorted(map(tuple, find_collocations(docs, top=top).collect()))
    # Spark's remainder keeps the sign of a negative id.
    assert found == by_hand([(langs.get(i % 3 if i >= 0 else -(-i % 3)), text) for i, text in rows], top)


def test_an_empty_table_has_no_phrases(make_docs):
    assert find_collocations(make_docs([])).count() == 0
    assert find_collocations(make_docs([(1, None), (2, "")])).count() == 0
