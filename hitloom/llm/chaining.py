"""Collinear chaining of seed matches between two texts, and alignment along the chains."""

import math
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np

# Chain scoring: each fragment word scores 1, and each gap word in either text costs GAP_COST.
GAP_COST = 0.1
MAX_GAP_WORDS = 128

# A gap needing more than _MAX_GAP_EDITS edits ends an alignment. When extending past the outermost
# seeds, each edit costs _EDIT_PENALTY words, and the search stops once the score falls more than
# _MAX_DROP below its best (X-drop).
_MAX_GAP_EDITS = 12
_EDIT_PENALTY = 4
_MAX_DROP = 16


class Fragment(NamedTuple):
    """Seeds on one diagonal: the first seed's start in both texts, and the offset to the last's."""

    start: int
    source_start: int
    reach: int

    @property
    def last(self) -> int:
        return self.start + self.reach

    @property
    def source_last(self) -> int:
        return self.source_start + self.reach


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(
            self.end - self.start, self.source_end - self.source_start
        )


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, item) pairs."""

    _NOTHING = -math.inf, -1

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def offer(self, position: int, score: float, item: int) -> None:
        node = position + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], (score, item))
            node += node & -node

    def best_before(self, position: int) -> tuple[float, int]:
        best = self._NOTHING
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def merge_seeds(seeds: Iterable[tuple[int, int]], max_step: int) -> list[Fragment]:
    """Merge ``(start, source_start)`` seeds at most ``max_step`` apart on the same diagonal."""
    fragments, last_by_diagonal = [], {}
    for start, source_start in sorted(seeds):
        idx = last_by_diagonal.get(start - source_start)
        if idx is not None and start - fragments[idx].last <= max_step:
            fragments[idx] = fragments[idx]._replace(reach=start - fragments[idx].start)
        else:
            last_by_diagonal[start - source_start] = len(fragments)
            fragments.append(Fragment(start, source_start, 0))
    return fragments


def score_chains(
    fragments: Sequence[Fragment], seed_length: int
) -> list[tuple[float, int]]:
    """Return the best chain score and predecessor index (or -1) for each fragment.

    ``fragments`` must be sorted by start. The gap cost separates into one term per endpoint, so the
    best predecessor is a maximum over the fragments that end earlier in both texts. A sweep line
    handles one text and a Fenwick tree the other.
    """
    source_ends = sorted(fragment.source_last for fragment in fragments)
    pending = deque(sorted(enumerate(fragments), key=lambda entry: entry[1].last))
    tree, chains = _MaxFenwickTree(len(fragments)), []
    for fragment in fragments:
        while pending[0][1].last < fragment.start:
            idx, candidate = pending.popleft()
            score = chains[idx][0] + GAP_COST * (candidate.last + candidate.source_last)
            tree.offer(bisect_left(source_ends, candidate.source_last), score, idx)
        score, predecessor = tree.best_before(
            bisect_left(source_ends, fragment.source_start)
        )
        gain = score - GAP_COST * (fragment.start + fragment.source_start)
        fragment_score = fragment.reach + seed_length
        chains.append(
            (fragment_score + gain, predecessor) if gain > 0 else (fragment_score, -1)
        )
    return chains


def extract_best_chains(
    fragments: Sequence[Fragment], seed_length: int
) -> Iterator[list[Fragment]]:
    """Yield disjoint chains covering all fragments, best first, split at gaps too wide to align."""
    scores = score_chains(fragments, seed_length)
    visited = set()
    for idx in sorted(range(len(fragments)), key=lambda i: -scores[i][0]):
        chain = []
        while idx >= 0 and idx not in visited:
            if chain and _gap_words(fragments[idx], chain[-1]) > MAX_GAP_WORDS:
                yield chain[::-1]
                chain = []
            chain.append(fragments[idx])
            visited.add(idx)
            idx = scores[idx][1]
        if chain:
            yield chain[::-1]


def _gap_words(earlier: Fragment, later: Fragment) -> int:
    return max(later.start - earlier.last, later.source_start - earlier.source_last)


def align_chain(
    words: np.ndarray, source: np.ndarray, chain: Sequence[Fragment], seed_length: int
) -> list[Alignment]:
    """Align two texts along a chain, filling its gaps and extending its ends by edit distance."""
    alignments: list[Alignment] = []
    for start, source_start, reach in chain:
        end = start + reach + seed_length
        source_end = source_start + reach + seed_length
        if end > len(words) or source_end > len(source):
            break
        current = Alignment(start, start, source_start, source_start, 0)
        if alignments:
            previous = alignments[-1]
            overlap = max(0, previous.end - start, previous.source_end - source_start)
            start = start + overlap
            source_start = source_start + overlap
            gap_edits = _edit_distance(
                words[previous.end : start], source[previous.source_end : source_start]
            )
            if gap_edits <= _MAX_GAP_EDITS:
                current = alignments.pop()._replace(edits=previous.edits + gap_edits)
        edits = (
            current.edits + (words[start:end] != source[source_start:source_end]).sum()
        )
        alignments.append(current._replace(end=end, source_end=source_end, edits=edits))
    return [_extend_alignment(words, source, alignment) for alignment in alignments]


def _extend_alignment(
    words: np.ndarray, source: np.ndarray, alignment: Alignment
) -> Alignment:
    left = _align_prefixes(
        words[: alignment.start][::-1], source[: alignment.source_start][::-1]
    )
    right = _align_prefixes(words[alignment.end :], source[alignment.source_end :])
    return Alignment(
        alignment.start - left.end,
        alignment.end + right.end,
        alignment.source_start - left.source_end,
        alignment.source_end + right.source_end,
        alignment.edits + left.edits + right.edits,
    )


def _align_prefixes(words: np.ndarray, source: np.ndarray) -> Alignment:
    """Return the highest-scoring alignment between a prefix of each text."""
    prefix_len = _common_prefix_length(words, source)
    best = Alignment(0, prefix_len, 0, prefix_len, 0)
    best_score = 0.0
    prev_end = -1
    for cost, end, diagonal, edits in _iter_min_cost_prefixes(
        words[prefix_len:].tolist(), source[prefix_len:].tolist()
    ):
        if prev_end + 1 - cost < best_score - _MAX_DROP:
            break
        if end - cost > best_score:
            best = Alignment(0, prefix_len + end, 0, prefix_len + end + diagonal, edits)
            best_score = end - cost
        prev_end = end
    return best


def _iter_min_cost_prefixes(
    words: list[int], source: list[int]
) -> Iterator[tuple[float, int, int, int]]:
    """Yield (cost, end, diagonal, edits) for each prefix alignment longer than all cheaper ones.

    An alignment's score is ``end - cost``. Matching words cost nothing, so for each edit count only
    the furthest-reaching end on each diagonal matters.
    """
    ends, heap, max_end = [-2, -1, -2], [], -1
    for edits in count():
        neighbours = zip(count(-edits), ends, ends[1:], ends[2:])
        ends = [-2, -2]
        for diagonal, insert_end, replace_end, delete_end in neighbours:
            limit = min(len(words), len(source) - diagonal)
            end = min(max(insert_end, replace_end + 1, delete_end + 1), limit)
            while end < limit and words[end] == source[end + diagonal]:
                end += 1
            ends.append(end)
            if end > max_end:
                heappush(
                    heap, (_EDIT_PENALTY * edits - diagonal / 2, -end, diagonal, edits)
                )
        ends += [-2, -2]

        # These are safe to emit: any alignment with more edits has a higher cost.
        while heap and heap[0][0] < (_EDIT_PENALTY - 0.5) * (edits + 1):
            cost, neg_end, diagonal, prefix_edits = heappop(heap)
            if -neg_end > max_end:
                max_end = -neg_end
                yield cost, max_end, diagonal, prefix_edits
        if max_end == len(words):
            return


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    """Return the length, in words, of the longest common prefix of two texts."""
    (mismatches,) = (words[: len(source)] != source[: len(words)]).nonzero()
    return int(mismatches[0]) if len(mismatches) else min(len(words), len(source))


def _edit_distance(words: np.ndarray, source: np.ndarray) -> int:
    """Return the word-level edit distance.

    Trimming the common prefix and suffix and reversing both texts do not change the result.
    """
    for _ in range(2):
        prefix_len = _common_prefix_length(words, source)
        words = words[prefix_len:][::-1]
        source = source[prefix_len:][::-1]
    *_, row = _iter_edit_distance_rows(words, source)
    return int(row[-1])


def _iter_edit_distance_rows(
    words: np.ndarray, source: np.ndarray
) -> Iterator[np.ndarray]:
    """For each prefix of ``words``, yield its edit distance to every prefix of ``source``."""
    row = lengths = np.arange(len(source) + 1)
    yield row
    for word in words:
        from_above = row + 1
        from_above[1:] = np.minimum(from_above[1:], row[:-1] + (source != word))
        row = np.minimum.accumulate(from_above - lengths) + lengths
        yield row
