"""Executor-side steps of substring deduplication, each operating on an Arrow batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitloom.llm import chaining
from hitloom.llm.batches import (
    sizes_to_offsets,
    from_lists,
    offsets_to_group_ids,
    concat_ranges,
    to_lists,
    to_structs,
)
from hitloom.llm.chaining import Fragment
from hitloom.llm.words import Texts, Vocabulary, Words, mix64, sliding_window_reduce

SEEDS_SCHEMA = "array<struct<seed: bigint, position: bigint, reach: bigint, first_position: bigint>>"
CHAINS_SCHEMA = (
    "array<array<struct<start: bigint, source_start: bigint, reach: bigint>>>"
)
EXCERPTS_SCHEMA = "doc_id bigint, start bigint, end bigint, words binary"
PASSAGES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, source_start: bigint, source_end: bigint, "
    "identity: double>>"
)
REMAINDER_SCHEMA = "n_words bigint, n_removed_words bigint, text string"

_CHAINS_TYPE = pa.list_(
    pa.list_(pa.struct(dict.fromkeys(Fragment._fields, pa.int64())))
)
_POSITION_FIELDS = dict.fromkeys(
    ("start", "end", "source_start", "source_end"), pa.int64()
)
_PASSAGES_TYPE = pa.list_(pa.struct(_POSITION_FIELDS | {"identity": pa.float64()}))

_EXCERPT_BATCH_WORDS = 2**20


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds and seeding parameters for passage matching.

    A passage needs at least ``min_words`` words and an identity (1 minus edits per word) of at
    least ``min_identity``.

    A seed is a minimizer: the n-gram of ``seed_words`` words with the smallest hash among
    ``window`` consecutive n-grams. Identical spans of ``seed_words + window - 1`` words are
    therefore guaranteed to share a seed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 8
    window: int = 16

    def __post_init__(self):
        if (
            min(self.seed_words, self.window) < 1
            or self.seed_words + self.window > self.min_words
        ):
            raise ValueError("a window of seeds must be shorter than a passage")
        if not 1 / self.min_words <= self.min_identity <= 1:
            raise ValueError(
                "the identity must lie between one word of a passage and all"
            )

    @property
    def end_words(self) -> int:
        """Number of consecutive matching words guaranteed in a passage, wherever its edits fall."""
        num_segments = self.min_words * (1 - self.min_identity) + 1
        return max(1, min(self.seed_words, int(self.min_words / num_segments)))

    @property
    def piece_words(self) -> int:
        """Maximum passage length for direct search; longer passages are found by chaining."""
        return 2 * self.min_words

    @property
    def source_words(self) -> int:
        """Maximum length of the source span for a passage of ``piece_words`` words."""
        return round(self.piece_words / self.min_identity)


def seeds(texts: pa.Array, matching: MatchConfig) -> pa.Array:
    """Return each text's seeds, collapsing repeats within a window into one seed with a ``reach``."""
    words = split_words(texts)
    offsets = np.arange(matching.window)
    hashes = words.run_hashes(matching.seed_words)
    window_starts = words.run_starts(matching.seed_words + matching.window - 1)
    minimizers = sliding_window_reduce(hashes, matching.window, np.minimum)[
        window_starts
    ]

    is_boundary = np.ones(len(window_starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(minimizers) != 0) | (
        np.diff(words.owners[window_starts]) != 0
    )
    first = window_starts[is_boundary[:-1]]
    last = window_starts[is_boundary[1:]]
    minimizers = minimizers[is_boundary[:-1]]
    last = last + offsets[-1]
    first += (hashes[first[:, None] + offsets] == minimizers[:, None]).argmax(axis=1)
    last -= (hashes[last[:, None] - offsets] == minimizers[:, None]).argmax(axis=1)
    return _to_seeds(words, minimizers, first, last - first)


def chains(shared: pa.Array, matching: MatchConfig) -> pa.Array:
    """Chain the seeds a text shares with one source, keeping chains long enough for a passage."""
    min_span = matching.min_words - matching.seed_words - 2 * (matching.window - 1)

    def find_candidate_chains(matches: list[dict]) -> list[list[Fragment]]:
        positions = ((match["position"], match["source_position"]) for match in matches)
        fragments = chaining.merge_seeds(positions, max_step=matching.window)
        best_chains = chaining.extract_best_chains(fragments, matching.seed_words)
        return [
            chain
            for chain in best_chains
            if chain[-1].last - chain[0].start >= min_span
        ]

    return pa.array(map(find_candidate_chains, shared.to_pylist()), _CHAINS_TYPE)


def excerpts(docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per entry in ``spans``, encoding its words as 32-bit hashes."""
    words = split_words(docs["text"])
    spans = docs["spans"].flatten()
    text_indices = pc.list_parent_indices(docs["spans"])
    starts, sizes = word_ranges(words, docs["spans"])
    # Limit the batch size: a heavily duplicated text's excerpts can be far larger than the text.
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // _EXCERPT_BATCH_WORDS)) + 1
    hashes = words.hashes.astype(np.uint32)
    for span_indices in np.split(np.arange(len(spans)), split_points):
        encoded_excerpts = [
            hashes[start:][:size].tobytes()
            for start, size in zip(starts[span_indices], sizes[span_indices])
        ]
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(text_indices.take(span_indices)),
                "start": spans.field("start").take(span_indices),
                "end": spans.field("end").take(span_indices),
                "words": pa.array(encoded_excerpts, pa.binary()),
            }
        )


def alignments(pairs: pa.Array, matching: MatchConfig) -> pa.Array:
    """Align the ``own`` and ``source`` excerpts along each ``chain`` and return the passages."""

    def iter_passages(chain: list[dict], own: dict, source: dict) -> Iterator[tuple]:
        own_offset = own["start"]
        source_offset = source["start"]
        word_hashes = (
            np.frombuffer(excerpt["words"], np.uint32) for excerpt in (own, source)
        )
        fragments = [
            Fragment(
                fragment["start"] - own_offset,
                fragment["source_start"] - source_offset,
                fragment["reach"],
            )
            for fragment in chain
        ]
        for alignment in chaining.align_chain(
            *word_hashes, fragments, matching.seed_words
        ):
            start, end, source_start, source_end, _ = alignment
            if (
                end - start >= matching.min_words
                and alignment.identity >= matching.min_identity
            ):
                source_span = source_start + source_offset, source_end + source_offset
                yield start + own_offset, end + own_offset, *source_span, alignment.identity

    return pa.array(
        [list(iter_passages(**pair)) for pair in pairs.to_pylist()], _PASSAGES_TYPE
    )


def whole_passage_seeds(docs: pa.Array, matching: MatchConfig) -> pa.Array:
    """Return a seed for each ``min_words``-gram of ``text`` whose minimizer is in the row's ``seeds``."""
    words = split_words(docs.field("text"))
    width = matching.min_words
    starts = words.run_starts(width)
    hashes = words.run_hashes(matching.seed_words)
    minimizers = sliding_window_reduce(
        hashes, width - matching.seed_words + 1, np.minimum
    )[starts]
    seed_hashes, bounds = from_lists(docs.field("seeds"))
    seed_lookup = Vocabulary.of(
        seed_hashes.view(np.uint64) + mix64(offsets_to_group_ids(bounds))
    )
    starts = starts[seed_lookup.numbers(minimizers + mix64(words.owners[starts])) >= 0]
    return _to_seeds(
        words, words.run_hashes(width)[starts], starts, np.zeros_like(starts)
    )


def remainders(docs: pa.Array) -> pa.Array:
    """Remove the words covered by ``spans``, and their trailing whitespace, from each ``text``."""
    texts = Texts.of(docs.field("text"))
    words = texts.split()
    is_covered = covered_word_mask(words, docs.field("spans"))
    next_starts = np.append(words.starts, len(texts.data))[1:]
    removed_sizes = (
        np.minimum(next_starts, texts.bounds[words.owners + 1]) - words.starts
    ) * is_covered

    remaining_bytes = np.delete(
        np.frombuffer(texts.data, np.uint8), concat_ranges(words.starts, removed_sizes)
    )
    bounds = texts.bounds - sizes_to_offsets(words.total(removed_sizes))
    remaining_texts = pa.StringArray.from_buffers(
        len(texts), *map(pa.py_buffer, (bounds.astype("i4"), remaining_bytes))
    )
    return to_structs(
        n_words=words.per_text,
        n_removed_words=words.total(is_covered),
        text=pc.if_else(docs.field("text").is_valid(), remaining_texts, None),
    )


def split_words(texts: pa.Array) -> Words:
    return Texts.of(texts).lower().split()


def _to_seeds(
    words: Words, hashes: np.ndarray, starts: np.ndarray, reach: np.ndarray
) -> pa.Array:
    text_indices = words.owners[starts]
    positions = starts - words.bounds[text_indices]
    _, first_indices, group_ids = np.unique(
        hashes + mix64(text_indices), return_index=True, return_inverse=True
    )
    seed_structs = to_structs(
        seed=hashes.view(np.int64),
        position=positions,
        reach=reach,
        first_position=positions[first_indices[group_ids]],
    )
    return to_lists(seed_structs, np.searchsorted(starts, words.bounds))


def word_ranges(words: Words, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's batch-wide start position and length, clipped to the end of its text."""
    flat_spans = spans.flatten()
    text_indices = pc.list_parent_indices(spans).to_numpy()
    start, end = (
        np.minimum(flat_spans.field(name).to_numpy(), words.per_text[text_indices])
        for name in ("start", "end")
    )
    return words.bounds[text_indices] + start, end - start


def covered_word_mask(words: Words, spans: pa.Array) -> np.ndarray:
    starts, sizes = word_ranges(words, spans)
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (starts, starts + sizes)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0
