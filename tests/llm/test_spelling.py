"""Spelling variants equal those found by trying every edit of every word."""

from __future__ import annotations

import random
import re
from collections import Counter

from ridepulse.llm.spelling import find_words, group_variants


def by_hand(words):
    counts = {word: n for word, n in Counter(words).items() if word and len(word) >= 5 and n >= 3}
    letters = {letter for word in counts for letter in word}
    forms, near = {}, {}
    for word in counts:
        cuts = [(word[:at], word[at:]) for at in range(len(word) + 1)]
        edits = {left + right[1:] for left, right in cuts} | {
            left + letter + rest for left, right in cuts for letter in letters for rest in (right, right[1:])}
        found = [edit for edit in edits if edit in counts and edit != word]
        near[word] = len(found)
        best = min(found, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word
    return {(word, forms[word], root(word), n, near[word], counts.get(forms[word])) for word, n in counts.items()}


def test_variants_match_all_edits(make_docs, odd_rows):
    rng, rows = random.Random(4), list(odd_rows)
    for number in range(60):
        word = "".join(rng.choice("abcÉé") for _ in range(rng.choice([5, 6, 7])))
        for copies in (40, 15, 5, 3):  # chains of ever rarer misspellings
            rows += [(1000 + number, f"{word}, {word.upper()}")] * copies
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "bb", "É"]) + word[at + 1:]
    words = find_words(make_docs(rows))
    found = {tuple(row) for row in group_variants(words).collect()}
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")]
    assert found == by_hand(lowered)
    assert any(form and form != root for _, form, root, *_ in found)


def test_equal_letters_in_a_row_make_one_neighbour(spark):
    words = spark.createDataFrame([(w,) for w in ["aaaaa"] * 3 + ["aaaaaa"] * 9 + ["aaaab"] * 4 + [None, "$$"]], "word string")
    found = {row.word: (row.form, row.n_near) for row in group_variants(words).collect()}
    assert found == {"aaaaa": ("aaaaaa", 2), "aaaaaa": (None, 1), "aaaab": (None, 1)}


def test_an_empty_table(make_docs):
    assert group_variants(find_words(make_docs([]))).count() == 0
