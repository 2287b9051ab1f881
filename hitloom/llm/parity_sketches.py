"""Parity sketches of shingle sets: the executor-side part of the Jaccard similarity join.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash. Shared
shingles cancel out, so the Hamming distance between two sketches (the number of differing cells) is
at most the size of the sets' symmetric difference. Two cell widths are used:

- 64-bit cells use the full shingle hash. They are equal only if they contain the same shingles,
  which makes them selective join keys.
- 1-bit cells allow many more cells in the same space. Their distance closely approximates the true
  difference, which makes them an effective prefilter for the exact comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from hitloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    to_lists,
    to_structs,
)
from hitloom.llm.words import Texts, mix64

PROFILE_SCHEMA = "n_shingles bigint, digest binary, keys array<bigint>"
LINK_SCHEMA = "a bigint, b bigint, similarity double"

# The low bits of a join key store its band index.
BAND_BITS = 5
NUM_BANDS = 2**BAND_BITS

_FILTER_BITS_PER_SHINGLE = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if their word shingle sets have a Jaccard index of at least ``percent``.

    Band ``b`` joins the pairs whose smaller set has from ``2**b`` to ``2**(b + 1) - 1`` shingles.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def max_difference(self, size):
        """Return the maximum symmetric difference of linked sets if either has at most ``size`` shingles."""
        return size * (100 - self.percent) // self.percent

    def spare_keys(self, band: int) -> int:
        """Return how many keys a set can safely skip; linked sets share more than this in their band."""
        return 3 + self.max_difference(2**band) // 8


@dataclass(frozen=True)
class ShingleSets:
    """The sorted, distinct shingle hashes of each text in a batch."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        words = Texts.of(texts).lower().split()
        ngram_hashes = words.run_hashes(shingle_words)

        def get_distinct_shingles(start: int, end: int) -> np.ndarray:
            if end - start < shingle_words:
                text_hash = xxhash.xxh3_64_intdigest(words.hashes[start:end])
                return np.array([text_hash] if end > start else [], np.uint64)
            sorted_hashes = np.sort(ngram_hashes[start : end - shingle_words + 1])
            return sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]

        shingle_sets = [
            get_distinct_shingles(*span) for span in pairwise(words.bounds.tolist())
        ]
        return cls(
            np.concatenate(shingle_sets),
            sizes_to_offsets([len(hashes) for hashes in shingle_sets]),
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.hashes[self.bounds[number] : self.bounds[number + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def bit_sketches(self) -> np.ndarray:
        """Return one row of 1-bit cells per set, packed into 64-bit integers."""
        width = int(self.sizes.max()) * _FILTER_BITS_PER_SHINGLE // 64 + 1
        flat_indices = _flat_sketch_indices(
            self.hashes, offsets_to_group_ids(self.bounds), width
        )
        return _scatter_xor(
            (len(self.sizes), width), flat_indices, np.uint64(1) << (self.hashes & 63)
        )


def _flat_sketch_indices(
    hashes: np.ndarray, rows: np.ndarray, width: int
) -> np.ndarray:
    """Return each shingle's row-major index into the sketch matrix."""
    return rows * width + ((hashes >> 32) * width >> 32).view(np.int64)


def _scatter_xor(
    shape: tuple[int, int], flat_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    sketches = np.zeros(shape, np.uint64)
    np.bitwise_xor.at(sketches.ravel(), flat_indices, values)
    return sketches


def profile(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return the size, 128-bit digest and join keys of each text's shingle set."""
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    sizes = shingle_sets.sizes
    keys = [np.zeros(0, np.uint64)]
    text_indices = [np.zeros(0, np.int64)]
    for band in range(int(sizes.max()).bit_length()):
        band_keys, band_text_indices = _compute_band_keys(
            shingle_sets, band, similarity
        )
        keys.append(band_keys)
        text_indices.append(band_text_indices)

    text_indices = np.concatenate(text_indices)
    keys_by_text = np.concatenate(keys)[np.argsort(text_indices, kind="stable")].view(
        np.int64
    )
    return to_structs(
        n_shingles=sizes,
        digest=pa.array(
            [xxhash.xxh3_128_digest(shingle_sets[i]) for i in range(len(sizes))]
        ),
        keys=to_lists(
            keys_by_text,
            sizes_to_offsets(np.bincount(text_indices, minlength=len(sizes))),
        ),
    )


def _compute_band_keys(
    shingle_sets: ShingleSets, band: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the join keys of the sets eligible for ``band``, and the set index of each key.

    Uses prefix filtering. Linked sketches differ in at most ``d`` cells, so if all sets rank their
    cells by the same rule, the pigeonhole principle guarantees that their first ``d + 1 + spare``
    cells have ``1 + spare`` in common. Cells with more shingles rank first, since unrelated texts
    are least likely to share them.
    """
    min_size, max_size = 2**band, 2 ** (band + 1) - 1
    sizes = shingle_sets.sizes
    spare = similarity.spare_keys(band)
    set_indices = np.flatnonzero(
        (sizes >= min_size) & (sizes * similarity.percent <= max_size * 100)
    )
    num_cells = similarity.max_difference(max_size) + 1 + 3 * spare

    hashes = shingle_sets.hashes[
        concat_ranges(shingle_sets.bounds[set_indices], sizes[set_indices])
    ]
    flat_indices = _flat_sketch_indices(
        hashes, offsets_to_group_ids(sizes_to_offsets(sizes[set_indices])), num_cells
    )
    sketches = _scatter_xor((len(set_indices), num_cells), flat_indices, hashes)
    cell_counts = np.bincount(flat_indices, minlength=sketches.size).reshape(
        sketches.shape
    )

    ranked_cells = np.argsort(
        ~np.minimum(cell_counts, 255).astype(np.uint8), axis=1, kind="stable"
    )
    prefix_lengths = (
        similarity.max_difference(np.minimum(sizes[set_indices], max_size)) + 1 + spare
    )
    rows = np.repeat(np.arange(len(set_indices)), prefix_lengths)
    columns = ranked_cells[rows, concat_ranges(0, prefix_lengths)]
    keys = mix64(sketches[rows, columns] + mix64(columns))
    return keys << BAND_BITS | band, set_indices[rows]


def finest_keys(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Return each text's shingle hashes as join keys, equivalent to one sketch cell per shingle."""
    shingle_sets = ShingleSets.of(texts, similarity.shingle_words)
    return to_lists(shingle_sets.hashes.view(np.int64), shingle_sets.bounds)


def find_tile_links(
    tile: pa.Table, similarity: SimilarityConfig, spanning: bool
) -> pa.Table:
    """Return the links between a tile's documents (``text``, ``label``) as label pairs.

    Documents with the same label are not compared. If ``spanning`` is true, each link merges its
    two labels, so the result is a spanning forest no matter how many documents are similar.
    Processing labels in ascending order keeps the trees shallow, so connected components converge
    in few iterations.
    """
    tile = tile.sort_by("label")
    shingle_sets = ShingleSets.of(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    links = list(
        _iter_links(
            shingle_sets, tile["label"].to_numpy().copy(), similarity.percent, spanning
        )
    )
    field_types = {"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}
    return pa.Table.from_pylist(
        [dict(zip(field_types, link)) for link in links], pa.schema(field_types)
    )


def _iter_links(
    shingle_sets: ShingleSets, labels: np.ndarray, percent: int, spanning: bool
) -> Iterator[tuple[int, int, float]]:
    sketches = shingle_sets.bit_sketches()
    sizes = shingle_sets.sizes
    for i in range(1, len(labels)):
        other_indices = np.flatnonzero(labels[:i] != labels[i])
        distances = np.bitwise_count(sketches[other_indices] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = distances * (100 + percent) <= (
            sizes[other_indices] + sizes[i]
        ) * (100 - percent)
        candidates = other_indices[is_candidate]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            intersection_size = len(
                np.intersect1d(shingle_sets[i], shingle_sets[j], assume_unique=True)
            )
            union_size = sizes[i] + sizes[j] - intersection_size
            if 100 * intersection_size >= percent * union_size:
                min_label, max_label = sorted((labels[i], labels[j]))
                yield min_label, max_label, intersection_size / union_size
                if spanning:
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
