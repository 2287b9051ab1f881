"""Task-level steps of the exhaustive search for near-duplicate passages.

A *match* is a passage of up to ``piece_words`` words whose first and last ``end_words`` words equal
those of its source. Every n-gram of ``end_words`` words is a *seed*. Each filter below is a
necessary condition for a match, so none is missed, whichever document contained its seeds first.

A *window* is the ``source_words`` words extending inwards from a candidate match endpoint.
Overlapping windows are shuffled between tasks as a single *excerpt*.
"""

from collections.abc import Iterator
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hitloom.llm.batches import (
    sizes_to_offsets,
    offsets_to_group_ids,
    pieces,
    concat_ranges,
    to_lists,
    to_structs,
)
from hitloom.llm.passage_batches import (
    MatchConfig,
    covered_word_mask,
    split_words,
    word_ranges,
)
from hitloom.llm.words import Texts, mix64, sliding_window_reduce

PACKED_SEEDS_SCHEMA = "bucket bigint, size bigint, seeds binary"
SHARED_SEEDS_SCHEMA = (
    "doc_id bigint, seed bigint, position int, count int, to_open int, asks boolean"
)
ENDPOINTS_SCHEMA = (
    "array<struct<seed: bigint, backward: boolean, position: int, reach: int>>"
)
# Each element of ``ends`` packs its reach into the upper 32 bits and its position into the lower.
EXCERPTS = (
    "doc_id bigint, words binary, outside bigint, request struct<backward: boolean, "
    "ends: array<bigint>, position: int, size: int, "
    "tiles: array<struct<tile: bigint, asks: boolean, holds: boolean>>>"
)
MATCHES_SCHEMA = (
    "doc_id bigint, source_id bigint, start bigint, end bigint, source_start bigint, "
    "source_end bigint, identity double, backward boolean"
)

_SEED_DTYPE = np.dtype(
    [
        ("hash", "u4"),
        ("doc_id", "i8"),
        ("position", "i4"),
        ("to_open", "i4"),
        ("near_open", "?"),
    ]
)
_SEED_BATCH_SIZE = 2**19
_WINDOW_BATCH_SIZE = 2**12
_PAIR_BATCH_SIZE = 2**15
_DISTANCE_BATCH_SIZE = 2**10
_WORD_HASH_BINS = 128
_EPSILON = 1e-9


def parcels(
    docs: Iterator[pa.RecordBatch], matching: MatchConfig, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Extract the seeds of every ``text`` and pack them into one row per bucket.

    Seeds are buffered across batches because a large corpus has too many buckets to pack each
    batch efficiently on its own.
    """
    buffered, num_seeds = [], 0
    for batch in chain.from_iterable(map(pieces, docs)):
        buffered.append(_extract_seeds(batch, matching, buckets))
        num_seeds += len(buffered[-1][0])
        if num_seeds >= _SEED_BATCH_SIZE:
            yield _pack_by_bucket(*map(np.concatenate, zip(*buffered)))
            buffered, num_seeds = [], 0
    if num_seeds:
        yield _pack_by_bucket(*map(np.concatenate, zip(*buffered)))


def _extract_seeds(
    docs: pa.RecordBatch, matching: MatchConfig, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket id and serialized bytes of each seed in every ``text``.

    Words outside a document's ``spans`` are *uncovered* (``open`` in field names). Seeds deep
    inside its exact ``copies`` are skipped because the source contains them in the same context.
    """
    words = split_words(docs["text"])
    ngram_size = matching.end_words
    starts, sizes = word_ranges(words, docs["copies"])
    doc_indices = pc.list_parent_indices(docs["copies"]).to_numpy()
    skip_starts = starts + matching.source_words * (starts > words.bounds[doc_indices])
    skip_ends = (
        starts
        + sizes
        - matching.source_words * (starts + sizes < words.bounds[doc_indices + 1])
    )
    skip_mask = np.zeros(len(words), bool)
    skip_mask[concat_ranges(skip_starts, np.maximum(skip_ends - skip_starts, 0))] = True

    starts = words.run_starts(ngram_size)
    starts = starts[~skip_mask[starts]]
    doc_indices = words.owners[starts]
    hashes = mix64(words.run_hashes(ngram_size)[starts])
    is_uncovered = ~covered_word_mask(words, docs["spans"])
    uncovered_indices = np.concatenate(
        [[-1], np.flatnonzero(is_uncovered), [len(words)]]
    )
    uncovered_rank = sizes_to_offsets(is_uncovered)[starts]
    prev_uncovered = uncovered_indices[uncovered_rank]
    next_uncovered = uncovered_indices[uncovered_rank + 1]

    seeds = np.empty(len(starts), _SEED_DTYPE)
    seeds["hash"], seeds["doc_id"] = hashes, docs["doc_id"].to_numpy()[doc_indices]
    seeds["position"] = starts - words.bounds[doc_indices]
    seeds["to_open"] = np.minimum(next_uncovered - starts, matching.piece_words)
    seeds["near_open"] = (
        prev_uncovered
        >= np.maximum(
            starts + ngram_size - matching.piece_words, words.bounds[doc_indices]
        )
    ) | (
        next_uncovered
        < np.minimum(starts + matching.piece_words, words.bounds[doc_indices + 1])
    )

    bucket_ids = ((hashes >> 32) % buckets).astype(np.min_scalar_type(buckets))
    return bucket_ids, seeds.view("u1").reshape(-1, _SEED_DTYPE.itemsize)


def _pack_by_bucket(bucket_ids: np.ndarray, seed_bytes: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(bucket_ids, kind="stable")
    offsets = _group_offsets(bucket_ids[order])
    # Transpose the bytes so that the high bytes of ids and positions compress to almost nothing.
    packed = [
        pa.compress(
            seed_bytes.take(order[start:end], axis=0).T.tobytes(), "zstd", asbytes=True
        )
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64),
            "size": np.diff(offsets),
            "seeds": pa.array(packed, pa.binary()),
        }
    )


def shared_seeds(bucket: pa.Table) -> pa.Table:
    """Return all occurrences of the seeds that have at least one query occurrence.

    An occurrence is a query (``asks``) if it is near an uncovered word and an earlier document
    contains the same seed.
    """
    offsets = sizes_to_offsets(bucket["size"].to_numpy())
    seed_bytes = np.empty((offsets[-1], _SEED_DTYPE.itemsize), "u1")
    for packed, start, end in zip(bucket["seeds"], offsets, offsets[1:]):
        decompressed = pa.decompress(
            packed.as_buffer(), (end - start) * _SEED_DTYPE.itemsize, "zstd"
        )
        seed_bytes[start:end] = (
            np.frombuffer(decompressed, "u1").reshape(_SEED_DTYPE.itemsize, -1).T
        )
    seeds = seed_bytes.reshape(-1).view(_SEED_DTYPE)
    seeds = seeds.take(np.argsort(seeds["hash"].astype(np.int64)))

    offsets = _group_offsets(seeds["hash"])
    group_ids = offsets_to_group_ids(offsets)
    min_doc_ids = np.minimum.reduceat(seeds["doc_id"], offsets[:-1])
    is_query = seeds["near_open"] & (seeds["doc_id"] > min_doc_ids[group_ids])
    selected = np.flatnonzero(np.logical_or.reduceat(is_query, offsets[:-1])[group_ids])
    return pa.table(
        {
            "doc_id": seeds["doc_id"][selected],
            "seed": seeds["hash"][selected].astype(np.int64)
            | bucket["bucket"][0].as_py() << 32,
            "position": seeds["position"][selected],
            "count": np.diff(offsets)[group_ids[selected]].astype(np.int32),
            "to_open": seeds["to_open"][selected],
            "asks": is_query[selected],
        }
    )


def rarer_ends(shared: pa.Array, matching: MatchConfig) -> pa.Array:
    """Select each text's shared seeds that could be the rarer endpoint of a match or its source.

    Both texts have the same two endpoints, so they agree on which is less frequent. ``reach`` is
    the length of the longest possible match containing an uncovered word, or 0 if the text can
    only be a source at that endpoint.
    """
    flattened = shared.flatten()
    doc_indices = pc.list_parent_indices(shared).to_numpy()
    sort_keys, order = np.unique(
        doc_indices << 32 | flattened.field("position").to_numpy(), return_index=True
    )
    seeds, positions, counts, dist_to_uncovered, is_query = (
        flattened.field(name).to_numpy(zero_copy_only=False)[order]
        for name in ("seed", "position", "count", "to_open", "asks")
    )
    ngram_size = matching.end_words
    query_offsets = sizes_to_offsets(is_query)
    # An edit changes at most ``ngram_size`` seeds, which gives a lower bound on the number of
    # shared seeds in a match of each size.
    sizes = np.maximum(np.arange(matching.source_words + 1), matching.min_words)
    min_seeds = (
        sizes * (1 - ngram_size * (1 - matching.min_identity))
        - ngram_size
        + 1
        - _EPSILON
    )
    min_seeds[
        : matching.min_words - _allowed_edits(np.array(matching.min_words), matching)
    ] = np.inf

    is_candidate = np.zeros(2 * len(sort_keys), bool)
    reach = np.zeros(2 * len(sort_keys), np.int32)
    starts = np.arange(len(sort_keys))
    for step in count(max(int(min_seeds.min()), 0)):
        starts = starts[: np.searchsorted(starts, len(sort_keys) - step)]
        sizes = sort_keys[starts + step] - sort_keys[starts] + ngram_size
        starts, sizes = (
            values[sizes <= matching.source_words] for values in (starts, sizes)
        )
        if not len(starts):
            break
        has_min_seeds = min_seeds[sizes] <= step + 1
        first, last, sizes = (
            starts[has_min_seeds],
            starts[has_min_seeds] + step,
            sizes[has_min_seeds],
        )
        rarer_endpoints = np.where(
            counts[first] <= counts[last], 2 * first, 2 * last + 1
        )
        can_match = (
            is_query[first]
            & is_query[last]
            & (query_offsets[last + 1] - query_offsets[first] >= min_seeds[sizes])
        )
        can_match &= (sizes >= matching.min_words) & (sizes <= matching.piece_words)
        can_match &= dist_to_uncovered[first] < sizes
        is_candidate[rarer_endpoints], reach[rarer_endpoints[can_match]] = (
            True,
            sizes[can_match],
        )

    candidates = np.flatnonzero(is_candidate)
    endpoints = to_structs(
        seed=seeds[candidates // 2],
        backward=candidates % 2 == 1,
        position=positions[candidates // 2],
        reach=reach[candidates],
    )
    return to_lists(
        endpoints,
        np.searchsorted(sort_keys[candidates // 2] >> 32, np.arange(len(shared) + 1)),
    )


def excerpts(docs: pa.RecordBatch, matching: MatchConfig) -> Iterator[pa.RecordBatch]:
    """Yield an excerpt for each of the ``requests`` of each ``text``.

    An excerpt contains the words extending inwards from the endpoint and the adjacent word
    ``outside`` it. Words are encoded as 32-bit hashes, or -1 beyond the bounds of the text.
    """
    words = split_words(docs["text"])
    hashes = words.hashes.astype(np.uint32)
    flattened = (
        docs["requests"].flatten(),
        pc.list_parent_indices(docs["requests"]).to_numpy(),
    )
    for offset in range(0, len(flattened[0]), _WINDOW_BATCH_SIZE):
        requests, doc_indices = (
            values[offset : offset + _WINDOW_BATCH_SIZE] for values in flattened
        )
        backward = requests.field("backward").to_numpy(zero_copy_only=False)
        starts = requests.field("position").to_numpy() + backward * (
            matching.end_words - 1
        )
        sizes = np.where(backward, starts + 1, words.per_text[doc_indices] - starts)
        sizes = np.minimum(sizes, requests.field("size")) * (
            starts < words.per_text[doc_indices]
        )
        steps = concat_ranges(0, sizes) * np.repeat(np.where(backward, -1, 1), sizes)
        excerpt_hashes = hashes[
            np.repeat(words.bounds[doc_indices] + starts, sizes) + steps
        ]
        adjacent = starts + np.where(backward, 1, -1)
        in_bounds = (adjacent >= 0) & (adjacent < words.per_text[doc_indices])
        outside = np.full(len(starts), -1)
        outside[in_bounds] = hashes[(words.bounds[doc_indices] + adjacent)[in_bounds]]
        buffers = map(
            pa.py_buffer, (4 * sizes_to_offsets(sizes).astype("i4"), excerpt_hashes)
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "words": pa.Array.from_buffers(
                    pa.binary(), len(requests), [None, *buffers]
                ),
                "outside": outside,
                "request": requests,
            }
        )


def find_longest_matches(bucket: pa.Table, matching: MatchConfig) -> pa.Table:
    """Return each query window's longest match among the earlier source windows in its ``tile``."""
    return pa.concat_tables(
        _match_windows(batch, matching)
        for batch in _iter_window_batches(bucket, matching)
    )


class _Windows(NamedTuple):
    """A batch of windows, sorted by ``group`` (one per tile and seed), document id and position.

    ``seeds`` holds the id of the seed starting at each of the ``words``, or -1 if that seed occurs
    only once. ``holds`` marks the windows that can serve as a source.
    """

    group: np.ndarray
    ids: np.ndarray
    positions: np.ndarray
    backward: np.ndarray
    reach: np.ndarray
    holds: np.ndarray
    outside: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    seeds: np.ndarray


def _iter_window_batches(bucket: pa.Table, matching: MatchConfig) -> Iterator[_Windows]:
    """Yield the windows of all excerpts in batches, without splitting a group across batches."""
    texts = Texts.of(bucket["words"].combine_chunks())
    width = matching.source_words + 1
    words = np.frombuffer(
        texts.data + bytes(4 * (width + matching.end_words)), np.uint32
    )
    seeds = sliding_window_reduce(
        words.astype(np.uint64), matching.end_words, lambda acc, x: mix64(acc) + x
    )
    seeds = pa.array(seeds).dictionary_encode().indices.to_numpy()
    shared_seed_ids = np.where(np.bincount(seeds)[seeds] > 1, seeds, -1)

    endpoint_lists = bucket["ends"].combine_chunks()
    endpoints = endpoint_lists.flatten().to_numpy()
    excerpt_indices = pc.list_parent_indices(endpoint_lists).to_numpy()
    tile, doc_ids, excerpt_positions, backward, is_query, is_source, outside = (
        bucket[name].to_numpy()[excerpt_indices]
        for name in (
            "tile",
            "doc_id",
            "position",
            "backward",
            "asks",
            "holds",
            "outside",
        )
    )
    reach, positions = np.divmod(endpoints, 2**32)
    excerpt_starts = texts.bounds[excerpt_indices] // 4
    excerpt_ends = texts.bounds[excerpt_indices + 1] // 4
    starts = np.minimum(
        excerpt_starts + abs(positions - excerpt_positions), excerpt_ends
    )
    lengths = np.minimum(excerpt_ends - starts, matching.source_words)
    reach = np.minimum(reach, lengths) * is_query
    outside = np.where(starts > excerpt_starts, words[starts - 1], outside)

    group_keys = tile + seeds[starts]
    order = np.lexsort((positions, doc_ids, group_keys))
    offsets = _group_offsets(group_keys[order])
    batch_offsets = offsets[_group_offsets(offsets[:-1] // _WINDOW_BATCH_SIZE)]
    columns = doc_ids, positions, backward, reach, is_source, outside, lengths
    for batch in np.split(order, batch_offsets[1:-1]):
        in_bounds = np.arange(width) < lengths[batch, None]
        yield _Windows(
            offsets_to_group_ids(_group_offsets(group_keys[batch])),
            *(values[batch] for values in columns),
            sliding_window_view(words, width)[starts[batch]] * in_bounds,
            sliding_window_view(shared_seed_ids, width)[starts[batch]],
        )


def _match_windows(windows: _Windows, matching: MatchConfig) -> pa.Table:
    _, doc_ids, positions, backward, *_, words, _ = windows

    # Best match per window: source window, match size, source size and edit distance.
    best = np.zeros((4, len(doc_ids)), np.int64)
    for pairs in _iter_candidate_pairs(windows, best[1], matching):
        pairs = pairs[:, pairs[2] > best[1, pairs[0]]]
        pairs = pairs[
            :, np.lexsort((abs(pairs[2] - pairs[3]), pairs[1], -pairs[2], pairs[0]))
        ]

        # Try the longest candidates first, so that a window with many near-duplicates is aligned
        # against only a few of them.
        limit = 1
        while pairs.size:
            in_batch = concat_ranges(0, np.diff(_group_offsets(pairs[0]))) < limit
            matches = np.vstack(
                [
                    pairs[:, in_batch],
                    _compute_edit_distances(words, pairs[:, in_batch], matching),
                ]
            )
            matches = matches[
                :, matches[4] <= _allowed_edits(matches[2:4].max(axis=0), matching)
            ]
            matches = matches[:, _group_offsets(matches[0])[:-1]]
            best[:, matches[0]] = matches[1:]
            pairs = pairs[:, ~in_batch & (pairs[2] > best[1, pairs[0]])]
            limit = 4 * limit

    matched = np.flatnonzero(best[1])
    source, size, source_size, edits = best[:, matched]
    start = positions[matched] - backward[matched] * (size - matching.end_words)
    source_start = positions[source] - backward[matched] * (
        source_size - matching.end_words
    )
    return pa.table(
        {
            "doc_id": doc_ids[matched],
            "source_id": doc_ids[source],
            "start": start,
            "end": start + size,
            "source_start": source_start,
            "source_end": source_start + source_size,
            "identity": 1 - edits / np.maximum(size, source_size),
            "backward": backward[matched],
        }
    )


class _FarEnds(NamedTuple):
    """Candidate far endpoints of matches within windows.

    Every prefix of window ``row`` with ``least`` to ``most`` words ends in the seed ``key``. The
    two sizes differ only within a run of a single repeated word.
    """

    row: np.ndarray
    least: np.ndarray
    most: np.ndarray
    key: np.ndarray

    def take(self, indices: np.ndarray) -> "_FarEnds":
        return _FarEnds(*(values[indices] for values in self))


class _PrefixHistograms:
    """Histograms of binned word hashes for every prefix of the given ``rows`` of ``words``."""

    def __init__(self, words: np.ndarray, rows: np.ndarray):
        self._numbers = np.zeros(len(words), np.int64)
        row_indices = np.arange(len(rows))
        self._numbers[rows] = row_indices
        self._counts = np.zeros(
            (words.shape[1], len(rows), _WORD_HASH_BINS),
            np.min_scalar_type(words.shape[1]),
        )
        for size, bins in enumerate(words[rows, :-1].T % _WORD_HASH_BINS, start=1):
            self._counts[size] = self._counts[size - 1]
            self._counts[size, row_indices, bins] += 1

    def common(self, *pairs: np.ndarray) -> np.ndarray:
        """Return an upper bound on the words matched by any alignment of each pair of prefixes."""
        query, source, size, source_size = pairs
        query_counts = self._counts[size, self._numbers[query]]
        source_counts = self._counts[source_size, self._numbers[source]]
        return np.einsum(
            "ij->i", np.minimum(query_counts, source_counts, out=query_counts)
        )


def _iter_candidate_pairs(
    windows: _Windows, best_sizes: np.ndarray, matching: MatchConfig
) -> Iterator[np.ndarray]:
    """Yield candidate matches as columns of (query window, earlier window, size, source size).

    The earliest sources come first. Later ones are considered only while they could improve on
    ``best_sizes``, which the caller updates between batches. A pair is skipped if its adjacent
    words are also equal and extend it to a longer match.
    """
    group, doc_ids, _, _, reach, is_source, outside, lengths, words, seeds = windows
    max_edits = _allowed_edits(np.arange(words.shape[1]), matching)

    def find_far_ends(
        rows: np.ndarray, min_size: int, max_sizes: np.ndarray
    ) -> _FarEnds:
        last = seeds[rows, max(min_size - matching.end_words, 0) :]
        sizes = np.arange(last.shape[1]) + max(min_size, matching.end_words)
        row_indices, steps = np.nonzero((last >= 0) & (sizes <= max_sizes[rows, None]))
        rows, sizes, keys = (
            rows[row_indices],
            sizes[steps],
            group[rows[row_indices]] << 32 | last[row_indices, steps],
        )
        offsets = _group_offsets(keys, rows, sizes - np.arange(len(sizes)))
        first, last = offsets[:-1], offsets[1:] - 1
        return _FarEnds(rows[first], sizes[first], sizes[last], keys[first])

    def get_adjacent_words(ends: _FarEnds) -> np.ndarray:
        """Return the words before and after each prefix, or -1 where unusable for pruning."""
        has_next = (ends.least == ends.most) & (ends.most < lengths[ends.row])
        next_words = np.where(has_next, words[ends.row, ends.most].astype(np.int64), -1)
        return np.stack([outside[ends.row], next_words])

    def filter_pairs(queries: _FarEnds, sources: _FarEnds) -> np.ndarray:
        is_extendable = (outside[queries.row] == outside[sources.row]) & (
            outside[queries.row] >= 0
        )
        queries = queries._replace(
            least=np.where(is_extendable, matching.piece_words, queries.least)
        )
        edit_limits = max_edits[np.maximum(queries.most, sources.most)]
        size_gap = np.maximum(
            queries.least - sources.most, sources.least - queries.most
        )
        selected = np.flatnonzero(
            (queries.least <= queries.most) & (size_gap <= edit_limits)
        )
        for left, right in ((queries, sources), (sources, queries)):
            overlap = histograms.common(
                left.row[selected],
                right.row[selected],
                left.least[selected],
                right.most[selected],
            )
            selected = selected[left.least[selected] - overlap <= edit_limits[selected]]

        # When pairing two runs of a repeated word, at least one is included up to its end.
        query_slack, source_slack = (
            (ends.most - ends.least)[selected] for ends in (queries, sources)
        )
        shifts = concat_ranges(-query_slack, query_slack + source_slack + 1)
        selected = np.repeat(selected, query_slack + source_slack + 1)
        query = queries.row[selected]
        size = queries.most[selected] + np.minimum(shifts, 0)
        source = sources.row[selected]
        source_size = sources.most[selected] - np.maximum(shifts, 0)
        is_maximal = (size == matching.piece_words) | (size == lengths[query])
        is_maximal |= (source_size == lengths[source]) | (
            words[query, size] != words[source, source_size]
        )
        has_similar_size = (
            abs(size - source_size) <= max_edits[np.maximum(size, source_size)]
        )
        pairs = np.stack([query, source, size, source_size])[
            :, is_maximal & has_similar_size
        ]
        longer_size = pairs[2:].max(axis=0)
        return pairs[
            :, longer_size - histograms.common(*pairs) <= max_edits[longer_size]
        ]

    # Deduplicate identical source windows within each group, keeping the earliest.
    window_bytes = pa.Array.from_buffers(
        pa.binary(words[0].nbytes), len(doc_ids), [None, pa.py_buffer(words)]
    )
    content_ids = window_bytes.dictionary_encode().indices.to_numpy()
    source_rows = np.flatnonzero(is_source)
    source_rows = source_rows[
        np.sort(
            np.unique((group << 32 | content_ids)[source_rows], return_index=True)[1]
        )
    ]
    source_ends = find_far_ends(
        source_rows, matching.min_words - max_edits[matching.min_words], lengths
    )
    query_ends = find_far_ends(np.flatnonzero(reach), matching.min_words, reach)

    keys = pa.array(query_ends.key).dictionary_encode()
    query_ends = query_ends._replace(key=keys.indices.to_numpy().astype(np.int64))
    key_indices = (
        pc.index_in(source_ends.key, keys.dictionary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    matched = np.flatnonzero(key_indices >= 0)
    if not len(matched):
        return
    source_ends = source_ends._replace(key=key_indices).take(
        np.sort(key_indices[matched] << 32 | matched) % 2**32
    )

    offsets = _group_offsets(group, doc_ids)
    row_limits = offsets[offsets_to_group_ids(offsets)][query_ends.row]
    adjacent_words = np.where(
        query_ends.most < matching.piece_words, get_adjacent_words(query_ends), -1
    ), get_adjacent_words(source_ends)
    partners, low, high = _find_partner_ranges(
        query_ends, source_ends, row_limits, *adjacent_words
    )
    pending = np.flatnonzero(low < high)
    start_counts, end_counts = (
        np.bincount(bounds, minlength=len(partners) + 1) for bounds in (low, high)
    )
    used_partners = partners[np.cumsum(start_counts - end_counts)[:-1] > 0]
    histograms = _PrefixHistograms(
        words, np.union1d(source_ends.row[used_partners], query_ends.row[pending])
    )

    source_offsets = _group_offsets(
        source_ends.key[partners], source_ends.row[partners]
    )
    limit = 8
    while len(pending):
        stop = np.minimum(low[pending] + limit, high[pending])
        stop = np.minimum(
            source_offsets[np.searchsorted(source_offsets, stop)], high[pending]
        )
        counts = stop - low[pending]
        buffered = []
        num_pairs = 0
        split_points = _group_offsets(
            sizes_to_offsets(counts)[:-1] // _PAIR_BATCH_SIZE
        )[1:-1]
        for batch, sizes in zip(
            np.split(pending, split_points), np.split(counts, split_points)
        ):
            query_indices = np.repeat(batch, sizes)
            source_indices = partners[concat_ranges(low[batch], sizes)]
            buffered.append(
                filter_pairs(
                    query_ends.take(query_indices), source_ends.take(source_indices)
                )
            )
            num_pairs += buffered[-1].shape[1]
            if num_pairs >= _PAIR_BATCH_SIZE:
                yield np.hstack(buffered)
                buffered, num_pairs = [], 0
        if num_pairs:
            yield np.hstack(buffered)
        low[pending], limit = stop, 16 * limit
        can_improve = query_ends.most[pending] > best_sizes[query_ends.row[pending]]
        pending = pending[can_improve & (stop < high[pending])]


def _find_partner_ranges(
    query_ends: _FarEnds,
    source_ends: _FarEnds,
    row_limits: np.ndarray,
    query_context: np.ndarray,
    source_context: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an array of ``source_ends`` indices and each query's range of partners in that array.

    A query's partners share its key and have a row below its entry in ``row_limits``.
    ``source_ends`` must be sorted by key. ``query_context`` and ``source_context`` hold the
    adjacent words on both sides. An endpoint that has its key's reference word (that of the first
    source) on one side is paired only with endpoints that have a different word there. This avoids
    pairing up the interior endpoints of heavily duplicated passages.
    """
    offsets = sizes_to_offsets(
        np.bincount(source_ends.key, minlength=query_ends.key.max() + 1)
    )
    reference_words = source_context[:, np.minimum(offsets, len(source_ends.key) - 1)]
    query_bitmasks, source_bitmasks = (
        np.array([1, 2]) @ ((words == reference_words[:, ends.key]) & (words >= 0))
        for words, ends in ((query_context, query_ends), (source_context, source_ends))
    )
    bitmasks, partners = np.nonzero(np.arange(4)[:, None] & source_bitmasks == 0)
    sort_keys = (
        bitmasks * len(offsets) + source_ends.key[partners]
    ) << 32 | source_ends.row[partners]
    lookup_keys = (query_bitmasks * len(offsets) + query_ends.key) << 32
    return (
        partners,
        np.searchsorted(sort_keys, lookup_keys),
        np.searchsorted(sort_keys, lookup_keys | row_limits),
    )


def _compute_edit_distances(
    words: np.ndarray, pairs: np.ndarray, matching: MatchConfig
) -> np.ndarray:
    """Compute the banded edit distance of each pair of prefixes. It is exact for valid matches."""
    distances = np.zeros(pairs.shape[1], np.int64)
    order = np.argsort(pairs[2])
    for batch in np.array_split(order, len(order) // _DISTANCE_BATCH_SIZE + 1):
        query, source, size, source_size = pairs[:, batch]
        band = int(_allowed_edits(pairs[2:, batch].max(), matching))
        query_words = words[query, : size.max()].T.copy()
        source_words = np.pad(words[source].T, [(band, band), (0, 0)]).copy(order="C")
        # A row holds the diagonals of the band. Each distance is stored minus its diagonal index,
        # which turns insertions into a running minimum.
        row = np.zeros(
            (2 * band + 1, len(batch)), np.min_scalar_type(-4 * words.shape[1])
        )
        row[:band] = words.shape[1]
        offsets = np.searchsorted(size, np.arange(len(query_words) + 1), side="right")
        for i, word in enumerate(query_words):
            deletion_cost = row[1:] + 2
            row += source_words[i : i + len(row)] != word
            np.minimum(row[:-1], deletion_cost, out=row[:-1])
            for power in range(len(row).bit_length()):
                row[2**power :] = np.minimum(row[2**power :], row[: -(2**power)])
            if offsets[i] < offsets[i + 1]:
                done = np.arange(offsets[i], offsets[i + 1])
                diagonal = source_size[done] - size[done]
                distances[batch[done]] = row[band + diagonal, done] + diagonal
    return distances


def _allowed_edits(sizes: np.ndarray, matching: MatchConfig) -> np.ndarray:
    return (sizes * (1 - matching.min_identity) + _EPSILON).astype(np.int64)


def _group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in columns], axis=0
    )
    return np.flatnonzero(is_boundary)
