import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.words import (
    BY_PUNCTUATION,
    BY_WHITESPACE,
    iter_slices,
    split_words,
    iter_value_counts,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

PATTERNS = {
    BY_WHITESPACE: rb"[^\x20\x09-\x0D]+",
    BY_PUNCTUATION: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
PIECES = st.sampled_from(
    ["a", "A", "é", " ", "\n", ",", "\x00", "7", "abcdefgh", "z" * 47]
)
TEXTS = st.lists(st.none() | st.lists(PIECES, max_size=12).map("".join), max_size=6)


def reference_tokenize(text, alphabet):
    return re.findall(PATTERNS[alphabet], (text or "").encode().lower())


@settings(deadline=None)
@given(TEXTS, st.sampled_from(list(PATTERNS)), st.integers(1, 3))
def test_shingle_hashes_match_iff_tokens_match(texts, alphabet, size):
    shingles = split_words(pa.array(["skipped", *texts])[1:], alphabet).shingles(size)
    tokenized_docs = [reference_tokenize(text, alphabet) for text in texts]
    expected = [
        [tuple(tokens[i : i + size]) for i in range(len(tokens) - size + 1)]
        for tokens in tokenized_docs
    ]
    assert shingles.sizes.tolist() == [len(doc_shingles) for doc_shingles in expected]
    pairs = set(zip(sum(expected, []), shingles.values, strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(shingles.values))


def test_jvm_word_counts_match_reference(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    for alphabet in PATTERNS:
        counts = dict(docs.select("doc_id", alphabet.count("text")).collect())
        assert counts == {
            i: len(reference_tokenize(text, alphabet))
            for i, text in enumerate(EDGE_CASE_TEXTS)
        }


def test_slices_cover_all_rows_and_split_after_oversized_row():
    slices = list(iter_slices(np.array([1, 1, 50, 0, 4, 4, 4]), 10))
    assert slices == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert list(iter_slices(np.array([], int), 10)) == []


def test_value_counts_aggregate_across_arrays():
    [(values, counts)] = iter_value_counts(
        [np.array([3, 1]), np.array([], int), np.array([3])]
    )
    assert (values.tolist(), counts.tolist()) == ([1, 3], [1, 2])
