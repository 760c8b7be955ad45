import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from arpent.llm.text import NON_WHITESPACE, TokenizedTexts, chunks

TEXTS = st.lists(st.text("abAé😀\0 \n\v", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [re.findall("[^ \n\v]+", text.replace("A", "a")) for text in texts]
    tokenized = TokenizedTexts(pa.array(texts), NON_WHITESPACE)
    all_tokens = [token for tokens in expected for token in tokens]
    assert tokenized.counts.tolist() == [len(tokens) for tokens in expected]
    assert (
        len(set(zip(all_tokens, tokenized.hashes.tolist())))
        == len(set(all_tokens))
        == len(set(tokenized.hashes.tolist()))
    )


@given(TEXTS)
def test_ngram_hashes_are_independent_of_adjacent_texts(texts):
    hashes_per_text = [
        TokenizedTexts(pa.array([text]), NON_WHITESPACE).gram_hashes(3)
        for text in texts
    ]
    assert (
        TokenizedTexts(pa.array(texts), NON_WHITESPACE).gram_hashes(3).tolist()
        == np.concatenate(hashes_per_text).tolist()
    )


def test_chunks_preserve_order_without_splitting_texts():
    texts = ["a" * 300_000, None, "b" * 2_000_000, *["c"] * 2000]
    text_chunks = [chunk.to_pylist() for chunk in chunks(pa.array(texts))]
    assert sum(text_chunks, []) == [text or "" for text in texts]
    assert max(map(len, text_chunks)) <= 512
