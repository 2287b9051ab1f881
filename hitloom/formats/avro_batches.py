"""Vectorized Avro binary encoding and decoding of request records in Arrow batches.

This module runs in Python workers. It iterates over the eight fields rather than the records,
processing each field for the whole batch with a few array operations.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitloom.formats.common import BAD_UTF8, EMPTY, MISSING
from hitloom.schema import DOUBLE_COLUMNS

CUT_SHORT = "cut_short"
BAD_INTEGER = "bad_integer"
NEGATIVE_LENGTH = "negative_length"
BAD_UNION_BRANCH = "bad_union_branch"
TRAILING_BYTES = "trailing_bytes"

_BYTES = pa.large_binary()
_DOUBLES_SIZE = 8 * len(DOUBLE_COLUMNS)

# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*\z"
)


def decode_batch(values: pa.Array, fields: Sequence[str]) -> pa.StructArray:
    """Validate all eight fields of each record and return ``error`` and the selected ``fields``."""
    reader = _Reader(values)
    columns = {name: column for name, column, _ in _read_fields(reader)}
    valid = pa.array(reader.valid)
    decoded = [pc.if_else(valid, columns[name], None) for name in fields]
    errors = pa.array(reader.errors, pa.string())
    return pa.StructArray.from_arrays([errors, *decoded], names=["error", *fields])


def measure_field_sizes(values: pa.Array) -> pa.StructArray:
    """Return a non-null flag and the encoded size in bytes for each field of each valid record."""
    reader = _Reader(values)
    names, columns, end_offsets = zip(*_read_fields(reader))
    sizes = np.diff([reader.starts, *end_offsets], axis=0) * reader.valid
    present = (pc.and_(column.is_valid(), reader.valid) for column in columns)
    fields = [
        pc.make_struct(*pair, field_names=["present", "bytes"])
        for pair in zip(present, sizes)
    ]
    return pa.StructArray.from_arrays(fields, names)


def _read_fields(reader: "_Reader") -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield the name, decoded values and end offsets of each field."""
    for name in ("uuid", "origin", "ip"):
        yield name, reader.strings(), reader.tell()
    union_index = reader.longs()
    reader.reject((union_index != 0) & (union_index != 1), BAD_UNION_BRANCH)
    yield "user_agent", reader.strings(present=union_index == 1), reader.tell()
    yield "timestamp", pa.array(reader.longs()), reader.tell()
    for count, (name, doubles) in enumerate(
        zip(DOUBLE_COLUMNS, reader.closing_doubles().T), 1
    ):
        yield name, pa.array(doubles), reader.tell() + 8 * count


def encode_batch(requests: pa.StructArray) -> pa.Array:
    """Encode a batch of requests, using minimal-length varints for string lengths and longs."""
    user_agent = requests.field("user_agent")
    doubles = np.column_stack(
        [requests.field(name).to_numpy() for name in DOUBLE_COLUMNS]
    )
    return _concat(
        *(_encode_strings(requests.field(name)) for name in ("uuid", "origin", "ip")),
        _encode_longs(user_agent.is_valid().cast(pa.int64()).to_numpy()),
        _encode_strings(user_agent).fill_null(b""),
        _encode_longs(requests.field("timestamp").to_numpy()),
        _slice_buffer(
            doubles.astype("<f8").tobytes(),
            np.arange(len(requests) + 1) * _DOUBLES_SIZE,
        ),
    ).cast(pa.binary())


class _Reader:
    """Vectorized reader with one cursor per record. Later reads skip records marked invalid."""

    def __init__(self, values: pa.Array):
        values = values.cast(_BYTES)
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        self._data = np.frombuffer(data or b"", np.uint8)
        self.starts = bounds[:-1]
        self._position = bounds[:-1].copy()
        self._end = bounds[1:]
        self.valid = np.ones(len(values), bool)
        self.errors = np.full(len(values), None)
        self.reject(values.is_null().to_numpy(zero_copy_only=False), MISSING)
        self.reject(self._position == self._end, EMPTY)

    def tell(self) -> np.ndarray:
        return self._position.copy()

    def reject(self, mask: np.ndarray, error: str) -> None:
        """Mark the records in ``mask`` invalid with ``error``, preserving any earlier error."""
        self.errors[mask & self.valid] = error
        self.valid &= ~mask

    def longs(self, present: np.ndarray | bool = True) -> np.ndarray:
        """Read zigzag varints: seven data bits per byte, with the high bit as continuation flag."""
        zigzag = np.zeros(len(self.valid), np.uint64)
        has_more = self.valid & present
        for shift in range(0, 64, 7):
            self.reject(has_more & (self._position >= self._end), CUT_SHORT)
            rows = np.flatnonzero(has_more & self.valid)
            if not rows.size:
                break
            byte = self._data[self._position[rows]]
            self._position[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            # The tenth byte may only hold the 64th bit; anything larger overflows a long.
            has_more[rows] = byte > (0x7F if shift < 63 else 1)
        self.reject(has_more, BAD_INTEGER)
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)

    def strings(self, present: np.ndarray | bool = True) -> pa.Array:
        """Read length-prefixed UTF-8 strings, returning null where ``present`` is false."""
        length = self.longs(present)
        self.reject(length < 0, NEGATIVE_LENGTH)
        self.reject(length > self._end - self._position, CUT_SHORT)
        start = self._position
        self._position = start + np.where(self.valid, length, 0)
        # Split at every start and end offset. Even slices are the strings, odd slices the gaps.
        offsets = np.append(np.column_stack([start, self._position]), len(self._data))
        slices = _slice_buffer(self._data, offsets)
        texts = slices.take(
            pa.array(np.arange(0, len(slices), 2), mask=~(self.valid & present))
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            invalid_utf8 = (
                ~pc.match_substring_regex(texts, _UTF8).fill_null(True).to_numpy(False)
            )
            self.reject(invalid_utf8, BAD_UTF8)
            return texts.take(pa.array(np.arange(len(texts)), mask=invalid_utf8)).cast(
                pa.string()
            )

    def closing_doubles(self) -> np.ndarray:
        """Read the trailing little-endian doubles, which must exactly fill the remaining bytes."""
        remaining = self._end - self._position
        self.reject(remaining < _DOUBLES_SIZE, CUT_SHORT)
        self.reject(remaining > _DOUBLES_SIZE, TRAILING_BYTES)
        raw = np.zeros((len(self.valid), _DOUBLES_SIZE), np.uint8)
        raw[self.valid] = self._data[
            self._position[self.valid, None] + np.arange(_DOUBLES_SIZE)
        ]
        return raw.view("<f8")


def _encode_longs(values: np.ndarray) -> pa.Array:
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    max_bits = max(int(zigzag.max(initial=0)).bit_length(), 1)
    shifted = zigzag[:, None] >> np.arange(0, max_bits, 7, dtype=np.uint64)
    encoded = (shifted.astype(np.uint8) & 0x7F) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    return _slice_buffer(
        encoded[byte_mask], np.concatenate([[0], byte_mask.sum(axis=1).cumsum()])
    )


def _encode_strings(texts: pa.Array) -> pa.Array:
    texts = texts.cast(_BYTES)
    return _concat(
        _encode_longs(pc.binary_length(texts).fill_null(0).to_numpy()), texts
    )


def _concat(*arrays: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*arrays, pa.scalar(b"", _BYTES))


def _slice_buffer(data: np.ndarray | bytes, cuts: np.ndarray) -> pa.Array:
    """Return zero-copy slices of ``data`` between consecutive offsets in ``cuts``."""
    buffers = [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(_BYTES, len(cuts) - 1, buffers)
