"""The queue of merges gives the ids and texts of the tokenizers library."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ridepulse.llm.merge_queue import decode_documents, encode_documents, load_tokenizer, round_trip


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=500, deadline=None)
@given(st.lists(st.one_of(st.sampled_from([" ", "  ", "\n", "'s", "the", "ing", "<|endoftext|>", "<|end", "\x85", "　"]),
                          st.text(st.characters(exclude_categories=["Cs"]), max_size=8))).map("".join))
def test_any_text_is_encoded_as_by_the_library(text):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own, library = load_tokenizer(path), tokenizers.Tokenizer.from_file(path)
    ids = own.encode(text)
    expected = library.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert own.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_documents_round_trip(make_docs, odd_rows, path):
    rows = [*odd_rows, (20, "<|endoftext|> don't " * 900), (21, "ab" * 60_000), (21, "ab" * 60_000), (22, "word next\n" * 150_000)]
    library, texts = tokenizers.Tokenizer.from_file(path), dict(rows)
    found = decode_documents(encode_documents(make_docs(rows), path), path).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert (row.n_tokens, bytes(row.decoded)) == (len(row.token_ids) // 4, text.encode())
    assert sorted(round_trip(make_docs(rows), path).collect(), key=str) == sorted(found, key=str)
    assert encode_documents(make_docs([]), path).count() == 0


def test_other_kinds_of_tokenizers_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
