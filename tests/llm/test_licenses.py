"""Naming phrases are counted exactly; templates are found by rare words in place."""

from __future__ import annotations

import re

from ridepulse.llm.licenses import PHRASES, TEMPLATES, find_phrases, match_templates, scan_licenses, split_words
from tests.llm.conftest import prose


def by_hand(text):
    """The phrases' places by comparing word lists."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.decode().split()]
    at = [i for i, _ in places]
    return (len(words), len(places), min(at, default=None), max(at, default=None),
            ",".join(sorted({label for _, label in places})))


def test_places_match_a_word_by_word_search(make_docs, odd_rows):
    rows = [*odd_rows, (30, "The MIT License, the mit-license; MIT licensed. MIT LICENSE"),
            (31, "Apache\nLicense. general public license mit license mit license"), (32, "mit licenseé"),
            (33, prose(1, 5000) + " Apache License " + prose(2, 5000)), (33, "Apache License")]
    found = scan_licenses(make_docs(rows)).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(repr((i, *by_hand(t))) for i, t in rows)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in found)


def test_a_long_text_full_of_notices_is_scanned_once():
    places = find_phrases([b"mit", b"license", b"and"] * 300_000)  # would take hours if every place were counted from 0
    assert places == [(at, "mit") for at in range(0, 900_000, 3)]


def test_every_template_is_found_inside_prose_and_edits_are_borne():
    for label, text, _ in TEMPLATES:
        words = split_words(f"{prose(3, 200)} {text} {prose(4, 200)}".encode())
        assert match_templates(words).get(label, 0) == 1
    edited = "Permission is hereby granted, entirely free of charge, to any person getting a copy of this " \
             "software and documentation files, to deal in the Software without restriction"
    assert 0.6 <= match_templates(split_words(edited.encode()))["mit"] <= 1
    assert match_templates(split_words(b"permission to copy software is granted to any person")) == {}


def test_no_rows(make_docs):
    assert scan_licenses(make_docs([])).count() == 0
