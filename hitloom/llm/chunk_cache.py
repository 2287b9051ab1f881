"""A NumPy-backed cache that maps text chunk hashes to token ids."""

from array import array
from collections.abc import Callable

import numpy as np

from hitloom.llm.batches import sizes_to_offsets, concat_ranges

# The concatenated token ids of several chunks or words, and the offsets that delimit them.
EncodedChunks = tuple[np.ndarray, np.ndarray]

DEFAULT_SLOTS = 2**21

_MAX_LOAD_FACTOR = 0.7
_MAX_IDS_PER_SLOT = 3
_ENCODE_BATCH_SIZE = 4_096


class ChunkCache:
    """An open-addressing hash table that is cleared when full, at about 28 bytes per slot."""

    def __init__(self, num_slots: int = DEFAULT_SLOTS):
        self._usual_slots = num_slots
        self._clear(0)

    def look_up(
        self, hashes: np.ndarray, encode: Callable[[np.ndarray], EncodedChunks]
    ) -> EncodedChunks:
        """Return the token ids of all chunks. ``encode`` gets one index per distinct cache miss."""
        capacity = len(self._keys)
        exceeds_load_factor = self._used + len(hashes) >= _MAX_LOAD_FACTOR * capacity
        if exceeds_load_factor or len(self._ids) > _MAX_IDS_PER_SLOT * capacity:
            self._clear(max(self._usual_slots, 2 * len(hashes)))

        # Mark the table as full until all claimed slots are populated, so an error invalidates it.
        num_used, self._used = self._used, len(self._keys)
        slots, misses = self._claim_slots(np.maximum(hashes, 1))
        for batch in np.array_split(misses, len(misses) // _ENCODE_BATCH_SIZE + 1):
            ids, offsets = encode(batch)
            self._spans[slots[batch], 0] = len(self._ids) + offsets[:-1]
            self._spans[slots[batch], 1] = np.diff(offsets)
            self._ids.frombytes(ids.astype(np.int32).tobytes())
        self._used = num_used + len(misses)

        starts, sizes = self._spans.take(slots, axis=0).T
        return np.frombuffer(self._ids, np.int32).take(
            concat_ranges(starts, sizes)
        ), sizes_to_offsets(sizes)

    def _clear(self, num_slots: int) -> None:
        self._keys, self._spans = np.zeros(num_slots, np.uint64), np.zeros(
            (num_slots, 2), np.int32
        )
        self._ids, self._used = array("i"), 0

    def _claim_slots(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's slot and the index of one key per new slot. Keys must be nonzero."""
        capacity = len(self._keys)
        slots = ((keys >> 32) * capacity >> 32).view(np.int64)
        pending = np.flatnonzero(self._keys.take(slots) != keys)
        claimed = [pending[:0]]
        while len(pending):
            insertable = pending[self._keys[slots[pending]] == 0]
            # When distinct keys collide on a slot, one write wins and the rest probe linearly.
            self._keys[slots[insertable]] = keys[insertable]
            claimed.append(
                insertable[self._keys[slots[insertable]] == keys[insertable]]
            )
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % capacity
        claimed = np.concatenate(claimed)
        return slots, claimed[np.unique(slots[claimed], return_index=True)[1]]
