"""The tree of joined pieces gives the same ids as encoding the whole text at once."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridepulse.llm.bpe import decode_documents, decode_tree, encode_documents, encode_tree, load_encoding, round_trip


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.one_of(st.sampled_from(" \n\t'sdtre19_.!é東  \x1c"), st.characters(
    exclude_categories=["Cs"])), max_size=120), leaf=st.integers(1, 9))
def test_any_leaf_size_gives_the_whole_texts_ids(text, leaf):
    encoding = load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ids = encode_tree(text, lambda part: encoding.encode_to_numpy(part, disallowed_special=()), leaf)
    assert ids.tolist() == encoding.encode_ordinary(text)
    assert decode_tree(ids, encoding.decode_bytes, leaf) == text.encode()


def test_documents_round_trip(make_docs, odd_rows, ranks):
    rows = [*odd_rows, (20, "<|endoftext|> don't " * 900), (21, "0" * 9000), (21, "0" * 9000)]
    found = decode_documents(encode_documents(make_docs(rows), ranks), ranks).collect()
    encoding, texts = load_encoding(ranks), dict(rows)
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert (row.n_tokens, bytes(row.decoded)) == (len(row.token_ids) // 4, text.encode())
    assert sorted(round_trip(make_docs(rows), ranks).collect(), key=str) == sorted(found, key=str)
    assert encode_documents(make_docs([]), ranks).count() == 0
