"""Property-based tests comparing the in-memory text indexes with naive reference implementations."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import windows
from venuedex.llm.fm_index import FmIndex
from venuedex.llm.suffix_arrays import build_lcp_array, build_suffix_array
from venuedex.llm.texts import Texts

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"\0", b"ab" * 15, b"a" * 40, bytes(range(200, 256))]),
    max_size=12,
)


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES.map(b"".join), st.sampled_from([1, 3, 17, 50, 1000]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    texts = Texts.of(pa.array([text]))
    suffix_array = build_suffix_array(texts.data, depth)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start : start + depth]
    )
    prefixes = [b"", *(text[start : start + depth] for start in suffix_array)]
    assert build_lcp_array(texts, suffix_array, depth).tolist() == [
        len(commonprefix(pair)) for pair in windows(prefixes, 2)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 77]), min_size=1, max_size=150),
    st.integers(1, 9),
    st.data(),
)
def test_fm_index_locates_every_occurrence(symbols, sample_rate, data):
    pattern = data.draw(st.lists(st.sampled_from(symbols), min_size=1, max_size=4))
    index = FmIndex(np.array(symbols), sample_rate)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start, window in enumerate(windows(symbols, len(pattern)))
        if window == pattern
    ]
    assert sorted(index.locate(first_row + np.arange(count))) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([b" ", b"\n", b"a", b"\0", b"b" * 31])).map(b"".join)
    )
)
def test_words_respect_text_boundaries_and_hashes_use_all_bytes(texts):
    words = Texts.of(pa.array(texts, pa.binary())).words()
    expected = [(text or b"").split() for text in texts]
    word_ids, vocabulary = words.numbered()
    assert words.counts.tolist() == list(map(len, expected))
    assert vocabulary.take(word_ids).to_pylist() == [
        word for text_words in expected for word in text_words
    ]
    assert (
        len(set(zip(word_ids, words.hashes(), strict=True)))
        == len(set(words.hashes()))
        == len(vocabulary)
    )
