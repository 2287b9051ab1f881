"""Encode text to token ids and decode it again, for BPE vocabularies with an end-of-word suffix.

These tokenizers drop whitespace, and no token spans it. A text can therefore be split into *chunks*
that are encoded independently. Most chunks recur, so each worker encodes them once and caches the
result, keyed by a 64-bit hash.

A null text has no tokens, and a null list of ids decodes to an empty string. A special token that
appears literally in a text is encoded as that token and preserved by decoding. Invalid UTF-8 is
replaced with U+FFFD.
"""

import json
import os
import re
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from hitloom.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    from_lists,
    to_lists,
    to_structs,
)
from hitloom.llm.bpe_automaton import TokenAutomaton
from hitloom.llm.chunk_cache import DEFAULT_SLOTS, ChunkCache, EncodedChunks
from hitloom.llm.words import WHITESPACE, Texts, Words

# With these normalizers and this pre-tokenizer pattern, chunking does not change the output.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
# The pattern always ends a word between a letter and one of these, so chunks are split there too.
_TRAILING_PUNCTUATION = b'.,;:!?")#$%&*'


class ChunkEncoder:
    """Callable that encodes a batch of texts to lists of token ids.

    Normalizes and pre-tokenizes uncached chunks with the tokenizer. Subclasses encode the words.
    """

    def __init__(self, tokenizer_file: str, cache_slots: int = DEFAULT_SLOTS):
        definition = _read_tokenizer_definition(tokenizer_file)
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.n_tokens = tokenizer.get_vocab_size()
        self._cache = ChunkCache(cache_slots)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._prepare(definition["model"], tokenizer)

    def __call__(self, batch: pa.Array) -> pa.Array:
        texts = Texts.of(batch)
        punct_positions = np.flatnonzero(texts.holds(_TRAILING_PUNCTUATION))
        preceding_bytes = np.frombuffer(texts.data, "S1")[punct_positions - 1]
        chunks = texts.split(cuts=punct_positions[np.strings.isalpha(preceding_bytes)])
        ids, offsets = self._cache.look_up(
            chunks.hashes, partial(self._encode_chunks, chunks)
        )
        return to_lists(ids, offsets[chunks.bounds])

    def shared(self) -> Callable[[pa.Array], pa.Array]:
        """Broadcast this encoder so that a worker's tasks share one instance and its cache."""
        broadcast = SparkSession.active().sparkContext.broadcast(self)
        return lambda texts: broadcast.value(texts)

    def _prepare(self, model: dict, tokenizer: Tokenizer) -> None:
        raise NotImplementedError

    def _encode_words(self, words: list[str]) -> EncodedChunks:
        raise NotImplementedError

    def _encode_chunks(self, chunks: Words, indices: np.ndarray) -> EncodedChunks:
        spans = zip(chunks.starts[indices].tolist(), chunks.lengths[indices].tolist())
        words = [
            self._split(chunks.data[start : start + length]) for start, length in spans
        ]
        ids, offsets = self._encode_words(list(chain.from_iterable(words)))
        return ids, offsets[sizes_to_offsets(list(map(len, words)))]

    def _split(self, chunk: bytes) -> list[str]:
        """Split a chunk into special tokens and words in the vocabulary's byte-level alphabet."""
        if chunk.isalpha():
            return [chunk.lower().decode()]
        words = []
        for part in self._around_special.split(chunk.decode(errors="replace")):
            if part in self._special:
                words.append(part)
            else:
                pre_tokens = self._splitter.pre_tokenize_str(
                    self._normalizer.normalize_str(part)
                )
                words += [word for word, _ in pre_tokens]
        return words

    def _each_word(
        self, words: list[str], to_ids: Callable[[str], list[int]]
    ) -> EncodedChunks:
        """Apply ``to_ids`` to each word, except special tokens, which map directly to their ids."""
        ids = []
        offsets = [0]
        special_tokens = self._special
        for word in words:
            ids += [special_tokens[word]] if word in special_tokens else to_ids(word)
            offsets.append(len(ids))
        return np.array(ids, np.int64), np.array(offsets)


class AutomatonEncoder(ChunkEncoder):
    """Encodes words with a ``TokenAutomaton``."""

    def _prepare(self, model: dict, tokenizer: Tokenizer) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._inner = {
            char: token_id for char, token_id in vocab.items() if len(char) == 1
        }
        self._final = {char: vocab[char + suffix] for char in self._inner}
        merges = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self._automaton = TokenAutomaton.compile(self.n_tokens, merges)

    def _encode_words(self, words: list[str]) -> EncodedChunks:
        def to_base_tokens(word: str) -> list[int]:
            return [*map(self._inner.get, word[:-1]), self._final[word[-1]]]

        return self._automaton.encode(*self._each_word(words, to_base_tokens))


class LibraryEncoder(ChunkEncoder):
    """Encodes words with the BPE model from the ``tokenizers`` library."""

    def _prepare(self, model: dict, tokenizer: Tokenizer) -> None:
        self._model = tokenizer.model

    def _encode_words(self, words: list[str]) -> EncodedChunks:
        tokenize = self._model.tokenize
        return self._each_word(
            words, lambda word: [token.id for token in tokenize(word)]
        )


def default_tokenizer_file() -> str:
    """Return the path of the tokenizer file used by the plans, under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode(text: Column | str, encoder: ChunkEncoder) -> Column:
    """Encode each text to token ids, without truncation, padding or added special tokens."""
    return apply_arrow_udf(encoder.shared(), text, "array<int>")


def decode(ids: Column | str, tokenizer_file: str) -> Column:
    """Decode ``ids`` to their token strings, joined by spaces. Unknown ids are skipped."""
    return apply_arrow_udf(
        partial(_join_tokens, _load_token_strings(tokenizer_file)), ids, "string"
    )


def round_trip(text: Column | str, tokenizer_file: str) -> Column:
    """Return a struct of the ``token_ids`` from the automaton and their ``decoded`` text.

    Uses one Python worker per task, whereas chaining ``encode`` and ``decode`` would need two.
    """
    to_ids = AutomatonEncoder(tokenizer_file).shared()
    labels = _load_token_strings(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = to_ids(texts)
        return to_structs(token_ids=ids, decoded=_join_tokens(labels, ids))

    return apply_arrow_udf(
        encode_and_decode, text, "token_ids array<int>, decoded string"
    )


def _join_tokens(labels: pa.Array, lists: pa.Array) -> pa.Array:
    ids, offsets = from_lists(lists)
    in_vocab = (ids >= 0) & (ids < len(labels))
    return pc.binary_join(
        to_lists(labels.take(ids[in_vocab]), sizes_to_offsets(in_vocab)[offsets]), " "
    )


def _read_tokenizer_definition(tokenizer_file: str) -> dict:
    definition = json.loads(Path(tokenizer_file).read_bytes())
    pre_tokenizers = (definition["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    special_token_bytes = "".join(
        token["content"] for token in definition["added_tokens"]
    ).encode()
    if not (
        definition["model"].get("end_of_word_suffix")
        and (definition["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and pre_tokenizers[0].get("pattern") == _WORD_PATTERN
        and not definition["decoder"]
        and set(special_token_bytes).isdisjoint(WHITESPACE + _TRAILING_PUNCTUATION)
    ):
        raise ValueError(
            "the tokenizer must be a lower-casing BPE that marks the ends of words"
        )
    return definition


def _load_token_strings(tokenizer_file: str) -> pa.Array:
    """Return all token strings, indexed by token id."""
    definition = _read_tokenizer_definition(tokenizer_file)
    added_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    vocab = definition["model"]["vocab"] | added_tokens
    return pa.array(sorted(vocab, key=vocab.get))
