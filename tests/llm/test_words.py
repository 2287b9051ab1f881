"""Test the NumPy text functions against pure-Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hitloom.llm.batches import pieces
from hitloom.llm.words import Texts, sliding_window_reduce
from tests.llm.support import EDGE_CASE_TEXTS, split

TEXTS = st.lists(st.none() | st.text("ab \n\0é", max_size=40), min_size=1, max_size=6)


@given(TEXTS, st.integers(1, 6))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, width):
    words = Texts.of(pa.array(["left out", *texts], pa.string())[1:]).split()
    assert words.per_text.tolist() == [len(split(text)) for text in texts]
    ngrams = [
        ngram
        for text in texts
        for ngram in zip(*(split(text)[i:] for i in range(width)))
    ]
    hashes = words.run_hashes(width)[words.run_starts(width)].tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * i + "b" + "a" * (40 - i) for i in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert len(set(Texts.of(pa.array(words)).split().hashes)) == len(words)


@given(st.lists(st.integers(0, 9), max_size=30), st.integers(1, 12))
def test_sliding_window_minimum(values, width):
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert (
        sliding_window_reduce(np.array(values), width, np.minimum).tolist() == expected
    )


def test_multi_row_chunks_respect_size_limit_and_no_rows_are_lost():
    chunks = list(pieces(pa.array(EDGE_CASE_TEXTS), limit=100))
    assert all(len(chunk) == 1 or chunk.nbytes <= 100 for chunk in chunks)
    assert pa.concat_arrays(chunks).to_pylist() == EDGE_CASE_TEXTS
