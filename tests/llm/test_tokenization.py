"""Test the token automaton against sequential BPE merges and the tokenizers library."""

import os
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitloom.llm import tokenization
from hitloom.llm.batches import sizes_to_offsets
from hitloom.llm.bpe_automaton import TokenAutomaton
from hitloom.llm.tokenization import (
    AutomatonEncoder,
    LibraryEncoder,
    default_tokenizer_file,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_tuples


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="module", params=[AutomatonEncoder, LibraryEncoder])
def encoder(request):
    return request.param(default_tokenizer_file())


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def apply_merges(word, merges):
    for left, right, merged in merges:
        output = []
        for token in word:
            if token == right and output[-1:] == [left]:
                output[-1] = merged
            else:
                output.append(token)
        word = output
    return word


@pytest.mark.parametrize("letters", [1, 2, 3])
def test_automaton_matches_sequential_merges(letters):
    rng = random.Random(letters)
    for _ in range(100):
        merged_ids = range(letters, letters + rng.randrange(25))
        merges = [
            (*(int(new_id * rng.random() ** 2) for _ in "lr"), new_id)
            for new_id in merged_ids
        ]
        words = [rng.choices(range(letters), k=rng.randint(1, 30)) for _ in range(30)]
        automaton = TokenAutomaton.compile(merged_ids.stop, merges)
        tokens, offsets = automaton.encode(
            np.concatenate(words), sizes_to_offsets(list(map(len, words)))
        )
        actual = [tokens[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [apply_merges(word, merges) for word in words]


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="earlier tokens"):
        TokenAutomaton.compile(3, [(2, 0, 1), (0, 0, 2)])
    with pytest.raises(ValueError, match="ends of words"):
        AutomatonEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_matches_library_on_edge_cases_and_full_vocabulary(encoder, library):
    vocab = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    texts = [*EDGE_CASE_TEXTS, " ".join(vocab), "".join(vocab[::9])]
    assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(library, texts)


@given(texts=st.lists(st.text() | st.text("aSt'.,!<|> \n1̸́é"), min_size=1, max_size=4))
@settings(deadline=None, max_examples=300)
def test_encoding_matches_library_on_arbitrary_text(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(library, texts)


def test_full_cache_does_not_affect_encoding(library):
    encoder = LibraryEncoder(default_tokenizer_file(), cache_slots=128)
    for texts in ([random_text(size, size % 4)] for size in [*range(40), 500, 3]):
        assert encoder(pa.array(texts)).to_pylist() == reference_token_ids(
            library, texts
        )


def test_columns_encode_and_decode_without_a_shuffle(spark, library):
    tokenizer_file = default_tokenizer_file()
    texts = [*EDGE_CASE_TEXTS, random_text(50_000, 0)]
    ids_col = tokenization.encode("text", AutomatonEncoder(tokenizer_file)).alias("ids")
    encoded_df = make_documents_df(spark, enumerate(texts)).select(ids_col)
    decoded_df = encoded_df.select("ids", tokenization.decode("ids", tokenizer_file))
    assert "Exchange" not in get_physical_plan(decoded_df)
    expected = reference_token_ids(library, texts)
    assert_same_rows(decoded_df, zip(expected, library.decode_batch(expected, False)))


def test_decode_skips_null_and_invalid_token_ids(spark):
    ids_df = make_df(spark, ids=[None, [], [320, None, -1, 99_999, 49_407]])
    decoded_df = ids_df.select(tokenization.decode("ids", default_tokenizer_file()))
    assert collect_tuples(decoded_df) == [("",), ("",), ("a</w> <|endoftext|>",)]
