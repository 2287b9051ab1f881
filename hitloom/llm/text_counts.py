"""Word, character and repetition counts used by the quality rules."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from hitloom.llm.batches import apply_arrow_udf, to_structs
from hitloom.llm.words import Texts, Words, mix64

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = range(0x80, 0xC0)
_WINDOW_WORDS = 3

_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_capitals bigint, n_digits bigint, "
    "n_punctuation bigint, n_lines bigint, n_dup_lines bigint, n_repeat_words bigint"
)


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts per text, all 0 for null. Words are split on ASCII whitespace.

    - ``n_words``, and ``word_chars``, the number of code points in those words
    - ``n_symbols`` (``#*$%&|<>``), and ASCII ``n_capitals``, ``n_digits`` and ``n_punctuation``
    - ``n_lines``, the non-blank lines, and ``n_dup_lines``, those that duplicate an earlier line
    - ``n_repeat_words``, the words covered by trigrams that occur more than once in the text
    """
    return apply_arrow_udf(_count_batch, text, _SCHEMA)


def _count_batch(batch: pa.Array) -> pa.Array:
    texts = Texts.of(batch)
    words = texts.split()
    n_lines, n_dup_lines = _count_lines(texts, words)
    return to_structs(
        n_words=words.per_text,
        word_chars=words.total(words.lengths) - texts.count(_UTF8_CONTINUATIONS),
        n_symbols=texts.count(_SYMBOLS),
        n_capitals=texts.count(string.ascii_uppercase.encode()),
        n_digits=texts.count(string.digits.encode()),
        n_punctuation=texts.count(string.punctuation.encode()),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
    )


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.split(b"\n")
    word_start, word_end = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    has_words = word_start < word_end
    text_indices = lines.owners[has_words]
    _, duplicates = _find_equal_hash_pairs(lines.hashes[has_words], text_indices)
    return lines.total(has_words), np.bincount(
        text_indices[duplicates], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.run_starts(_WINDOW_WORDS)
    pairs = _find_equal_hash_pairs(
        words.run_hashes(_WINDOW_WORDS)[starts], words.owners[starts]
    )
    covered = np.zeros(len(words), bool)
    covered[starts[np.concatenate(pairs), None] + np.arange(_WINDOW_WORDS)] = True
    return words.total(covered)


def _find_equal_hash_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs linking adjacent members of each group of equal hashes within a text."""
    keys = hashes + mix64(text_indices)
    order = np.argsort(keys)
    equal = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[equal], order[equal + 1]
