"""Row-at-a-time reference codecs, written for clarity and used to verify the Spark codecs."""

import io
import json
import math
import re
import struct

from tests.support import Request


def encode_avro_long(number):
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag >= 128:
        encoded.append(zigzag % 128 + 128)
        zigzag //= 128
    return bytes([*encoded, zigzag])


def to_avro(request):
    def encode_string(value):
        return encode_avro_long(len(value.encode())) + value.encode()

    agent = (
        b"\x00"
        if request.user_agent is None
        else b"\x02" + encode_string(request.user_agent)
    )
    numbers = encode_avro_long(request.timestamp) + struct.pack("<3d", *request[5:])
    return b"".join(map(encode_string, request[:3])) + agent + numbers


def from_avro(value):
    """Decode an Avro value, returning None unless it is exactly one valid request."""
    stream = io.BytesIO(value or b"")

    def require(condition):
        if not condition:
            raise ValueError

    def read_long():
        zigzag = 0
        for shift in range(0, 70, 7):
            (byte,) = stream.read(1)
            zigzag += byte % 128 << shift
            if byte < 128:
                break
        require(byte < 128 and zigzag < 2**64)
        return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2

    def read_string():
        size = read_long()
        require(0 <= size <= len(value) - stream.tell())
        return stream.read(size).decode()

    try:
        strings = (read_string(), read_string(), read_string())
        union_index = read_long()
        require(union_index in (0, 1))
        agent = read_string() if union_index else None
        return Request(
            *strings, agent, read_long(), *struct.unpack("<3d", stream.read())
        )
    except (ValueError, struct.error):
        return None


def to_json(request):
    fields = {
        "userAgent" if k == "user_agent" else k: v for k, v in request._asdict().items()
    }
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    return json.dumps(
        non_null_fields, ensure_ascii=False, separators=(",", ":")
    ).encode()


def from_json(value):
    """Decode a JSON value, returning None unless it is exactly one valid request."""
    try:
        fields = json.loads(value.decode(), parse_constant=int)
        strings = [fields[name] for name in ("uuid", "origin", "ip")]
        agent = fields.get("userAgent")
        timestamp = fields["timestamp"]
        numbers = [fields[name] for name in ("latitude", "longitude", "price")]
    except (ValueError, KeyError, TypeError, AttributeError):
        return None
    has_valid_types = (
        all(type(text) is str for text in strings)
        and (agent is None or type(agent) is str)
        and (type(timestamp) is int and -(2**63) <= timestamp < 2**63)
        and all(type(number) in (int, float) for number in numbers)
    )
    return (
        Request(*strings, agent, timestamp, *map(float, numbers))
        if has_valid_types
        else None
    )


def to_csv(request):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if set(text) & set('",\r\n') else text
        )

    return ",".join(map(format_field, request))


def from_csv(record):
    """Parse a CSV record, returning None unless it is exactly one valid request."""
    raw_fields = [""]
    for character in record:
        if character == "," and raw_fields[-1].count('"') % 2 == 0:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    fields = []
    for text in raw_fields:
        is_quoted = len(text) > 1 and text[0] == text[-1] == '"'
        if (
            ('"' in text[1:-1].replace('""', ""))
            if is_quoted
            else set(text) & set('"\r\n')
        ):
            return None
        fields.append(text[1:-1].replace('""', '"') if is_quoted else text)
    if len(fields) != 8 or not all(
        re.fullmatch(r"[-+.eE0-9]+", text) for text in fields[4:]
    ):
        return None
    try:
        timestamp = int(fields[4])
        numbers = [float(text) for text in fields[5:]]
    except ValueError:
        return None
    in_range = -(2**63) <= timestamp < 2**63 and all(map(math.isfinite, numbers))
    return (
        Request(*fields[:3], fields[3] or None, timestamp, *numbers)
        if in_range
        else None
    )
