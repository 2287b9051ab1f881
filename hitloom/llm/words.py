"""Vectorized tokenization and hashing of text batches, without a Python object per word.

Words and n-grams are compared by 64-bit hashes, which depend only on their bytes.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from hitloom.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# The constants of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one UTF-8 buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def holds(self, byte_values: Iterable[int]) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        lookup_table = np.zeros(256, bool)
        lookup_table[list(byte_values)] = True
        return np.frombuffer(self.data.translate(lookup_table.tobytes()), bool)

    def count(self, byte_values: Iterable[int]) -> np.ndarray:
        """Count the bytes of each text that are in ``byte_values``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.holds(byte_values)), self.bounds)
        )

    def split(
        self, separators: bytes = WHITESPACE, cuts: np.ndarray | None = None
    ) -> "Words":
        """Split into words on ``separators``, and also before each byte offset in ``cuts``."""
        in_word = ~self.holds(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        if cuts is not None:
            continues_word[cuts] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        return Words(self.data, starts, lengths, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``; words ``bounds[i]:bounds[i + 1]`` belong to text ``i``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word: the sum of its 8-byte chunks, hashed with the remaining length."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks + remaining.view(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.lengths)
        long_word_ids = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, tail_counts)
        chunk_offsets = 8 * concat_ranges(1, tail_counts)
        tail_hashes = hash_chunks(
            self.starts[word_ids] + chunk_offsets,
            self.lengths[word_ids] - chunk_offsets,
        )
        hashes[long_word_ids] += np.add.reduceat(
            tail_hashes, sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def truncated(self, max_length: int) -> "Words":
        """Truncate every word to at most ``max_length`` bytes."""
        return Words(
            self.data, self.starts, np.minimum(self.lengths, max_length), self.bounds
        )

    def run_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of ``width`` words, including those that cross text boundaries."""
        return sliding_window_reduce(
            self.hashes, width, lambda left, right: mix64(left) + right
        )

    def run_starts(self, width: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``width`` words that lie within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.per_text - width + 1, 0))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])


@dataclass(frozen=True)
class Vocabulary:
    """A fixed set of terms, indexed in hash order."""

    hashes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray) -> "Vocabulary":
        return cls(np.unique(hashes))

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each term, or -1 if it is out of vocabulary."""
        return pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()

    def presence(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a boolean document-term matrix, with a row per text and a column per term."""
        present = np.zeros((len(bounds) - 1, len(self) + 1), bool)
        present[offsets_to_group_ids(bounds), self.numbers(hashes)] = True
        return present[:, :-1]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on 64-bit integers."""
    values = values.view(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each window of ``width`` values by combining two shorter ones, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return apply_arrow_udf(
        lambda texts: pa.array(Texts.of(texts).split().per_text), text, "bigint"
    )
