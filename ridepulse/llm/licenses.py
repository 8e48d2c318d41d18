"""Licence notices in texts, found with a positional index of rare words.

Every notice template is indexed by its rarest words, those in the fewest
templates, with their positions. A text looks up its words in that index. Hits
that agree on where the template would start make a candidate, and it counts
if the template's key phrases stand there as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame

from ridepulse.llm.blocks import text_bytes

#: Phrases that name a licence by themselves.
PHRASES = {
    b"mit license": "mit",
    b"apache license": "apache",
    b"general public license": "gpl",
}

#: Notices as authors write them: label, text, phrases that must not be missing.
TEMPLATES = [
    ("mit", "Released under the MIT License", ["mit license"]),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the Software without restriction",
     ["permission is hereby granted", "without restriction"]),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software", ["copies or substantial portions of the software"]),
    ("apache", "Licensed under the Apache License, Version 2.0", ["apache license"]),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0", ["apache org licenses license 2 0"]),
    ("gpl", "This work is licensed under the GNU General Public License, version 3",
     ["gnu general public license"]),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
            "of the GNU General Public License as published by the Free Software Foundation",
     ["free software foundation", "gnu general public license"]),
    ("lgpl", "under the terms of the GNU Lesser General Public License", ["lesser general public license"]),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software "
             "Foundation", ["affero general public license"]),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met", ["source and binary forms"]),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
            "and the following disclaimer in the documentation and/or other materials provided with the "
            "distribution", ["redistributions in binary form", "following disclaimer"]),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted", ["with or without fee"]),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
     ["mozilla public license"]),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse "
            "Public License", ["eclipse public license"]),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the "
             "authors be held liable for any damages arising from the use of this software",
     ["in no event will the authors be held liable"]),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     ["unencumbered software", "public domain"]),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
            "rights to this work", ["waived all copyright"]),
    ("cc-by", "Licensed under CC BY 4.0", ["cc by 4 0"]),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", ["cc by sa"]),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", ["cc by nc"]),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
     ["creative commons attribution 4 0"]),
]
#: Rarest words of a template that are indexed, and the share of them that must agree on a place.
INDEXED, LEAST_SHARE = 8, 0.6
#: Words that may be inserted or missing between two agreeing hits.
SLACK = 4

# Digits, letters (lower-cased) and bytes beyond ASCII make words; all else separates them.
_TO_WORDS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


@cache
def rare_word_index() -> tuple[dict[bytes, list[tuple[int, int]]], list[tuple[str, int, int, list[bytes]]]]:
    """Postings (template, position) by word; and label, length, indexed words, key phrases by template."""
    texts = [split_words(text.encode()) for _, text, _ in TEMPLATES]
    rarity = {word: log(len(texts) / sum(word in other for other in texts)) for text in texts for word in text}
    postings, templates = defaultdict(list), []
    for number, ((label, _, phrases), text) in enumerate(zip(TEMPLATES, texts, strict=True)):
        rarest = sorted(range(len(text)), key=lambda at: (-rarity[text[at]], at))[:INDEXED]
        for at in rarest:
            postings[text[at]].append((number, at))
        templates.append((label, len(text), len(rarest), [phrase.encode() for phrase in phrases]))
    return dict(postings), templates


def find_phrases(words: list[bytes]) -> list[tuple[int, str]]:
    """Word positions at which a naming phrase starts, with its label."""
    joined = b" %s " % b" ".join(words)
    places = []
    for phrase, label in PHRASES.items():
        at = word = 0
        for match in re.finditer(b" (?=%s )" % phrase, joined):
            word += joined.count(b" ", at, match.start())  # counted on from the last match
            at = match.start()
            places.append((word, label))
    return places


def match_templates(words: list[bytes]) -> dict[str, float]:
    """Labels of the templates found, each with the best share of indexed words in place."""
    postings, templates = rare_word_index()
    starts = defaultdict(list)  # by template: where it would start, and which of its words says so
    for at, word in enumerate(words):
        for number, position in postings.get(word, ()):
            starts[number].append((at - position, position))
    found: dict[str, float] = {}
    for number, hits in starts.items():
        label, length, indexed, phrases = templates[number]
        hits.sort()
        first, inside = 0, defaultdict(int)
        for start, position in hits:
            inside[position] += 1
            while hits[first][0] < start - SLACK:
                inside[hits[first][1]] -= 1
                if not inside[hits[first][1]]:
                    del inside[hits[first][1]]
                first += 1
            share = len(inside) / indexed
            if share >= LEAST_SHARE and share > found.get(label, 0):
                place = b" %s " % b" ".join(words[max(0, hits[first][0] - SLACK):start + length + SLACK])
                if all(b" %s " % phrase in place for phrase in phrases):
                    found[label] = share
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vocabulary = rare_word_index()[0].keys()
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        rows = []
        for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
            words = split_words(data[start:stop].tobytes())
            places, labels = [], {}
            if not vocabulary.isdisjoint(words):
                places, labels = find_phrases(words), match_templates(words)
            base = {label for _, label in places}
            at = [place for place, _ in places]
            rows.append((len(words), len(places), min(at, default=None), max(at, default=None),
                         ",".join(sorted(base)), ",".join(sorted(base | labels.keys())),
                         max(labels.values(), default=0.0)))
        columns = list(zip(*rows, strict=True)) or [[]] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every whole text, one row per document.

    ``n_words`` words; ``n_base`` places of the naming phrases, ``first_word``
    and ``last_word`` the first and last of them (null if none); ``base_labels``
    their licences, ``labels`` these and the matched templates', both sorted and
    comma-joined; ``score`` the largest share of a template's rare words found
    in place (0 if none). A null text counts as empty; repeated rows are scanned
    alike.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
               "first_word long, last_word long, base_labels string, labels string, score double")
