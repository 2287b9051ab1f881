"""TFRecord framing for byte strings, with CRC-32C vectorized across records.

A frame is the payload's length (8 bytes), the masked checksum of those bytes (4), the payload, and
the payload's masked checksum (4). All numbers are little-endian.
"""

import struct
from collections.abc import Iterator, Sequence
from functools import cache
from typing import BinaryIO

import numpy as np

from hitloom.llm.batches import sizes_to_offsets, concat_ranges

_HEADER = struct.Struct("<8sI")
_FOOTER = struct.Struct("<I")

# The reflected Castagnoli polynomial, and the constant that TFRecord adds to mask a checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 64
_READ_BYTES = 2**24


class CorruptRecord(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    fields = zip(
        lengths, _mask_crcs(crc32c(lengths)), payloads, _mask_crcs(crc32c(payloads))
    )
    return [
        _HEADER.pack(*header) + payload + _FOOTER.pack(crc)
        for *header, payload, crc in fields
    ]


def decode_frames(frames: Sequence[bytes]) -> list[bytes]:
    """Validate the length and both checksums of each frame, and return the payloads."""
    payloads = [frame[_HEADER.size : -_FOOTER.size] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecord("a record does not match its length or its checksums")
    return payloads


def split_frames(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the length-prefixed frames of a stream; ``decode_frames`` validates them."""
    while frame := stream.read(_HEADER.size):
        frame_size = _HEADER.size + int.from_bytes(frame[:8], "little") + _FOOTER.size
        while len(frame) < frame_size:
            # Cap each read so that a corrupt length field cannot trigger a huge allocation.
            if not (chunk := stream.read(min(frame_size - len(frame), _READ_BYTES))):
                raise CorruptRecord("a record is cut short")
            frame += chunk
        yield frame


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A raw CRC is linear and ignores leading zeros. Messages are therefore left-padded to whole
    blocks, all block CRCs are computed at once, and each is shifted past the blocks that follow it.
    """
    sizes = np.array([len(message) for message in messages], np.int64)
    block_counts = sizes // _BLOCK_BYTES + 1
    padded_sizes = (block_counts * _BLOCK_BYTES).tolist()
    padded = b"".join(
        message.rjust(width, b"\0") for message, width in zip(messages, padded_sizes)
    )

    crcs = np.zeros(block_counts.sum(), np.uint32)
    for words in np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4).T:
        crcs = _apply_shift_table(_zero_shift_table(2), crcs ^ words)
    trailing_blocks = np.repeat(block_counts, block_counts) - concat_ranges(
        1, block_counts
    )
    crcs = np.bitwise_xor.reduceat(
        _feed_zero_bytes(crcs, trailing_blocks * _BLOCK_BYTES),
        sizes_to_offsets(block_counts)[:-1],
    )
    return ~(crcs ^ _feed_zero_bytes(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes))


def _mask_crcs(crcs: np.ndarray) -> list[int]:
    return ((crcs >> 15 | crcs << 17) + np.uint32(_MASK_DELTA)).tolist()


def _feed_zero_bytes(registers: np.ndarray, zero_counts: np.ndarray) -> np.ndarray:
    """Advance each CRC register in place by the corresponding number of zero bytes."""
    for power in range(int(zero_counts.max(initial=0)).bit_length()):
        indices = np.flatnonzero(zero_counts >> power & 1)
        registers[indices] = _apply_shift_table(
            _zero_shift_table(power), registers[indices]
        )
    return registers


@cache
def _zero_shift_table(power: int) -> np.ndarray:
    """Build the table that advances a register's low and high halves by ``2**power`` zero bytes."""
    if power:
        return _apply_shift_table(
            _zero_shift_table(power - 1), _zero_shift_table(power - 1)
        )
    registers = np.arange(2**16, dtype=np.uint32) << np.array([[0], [16]], np.uint32)
    for _ in range(8):
        registers = registers >> 1 ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


def _apply_shift_table(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return table[0].take(registers & 0xFFFF) ^ table[1].take(registers >> 16)
