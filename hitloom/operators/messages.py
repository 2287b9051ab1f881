"""Encode requests as topic messages and decode them, for batch and streaming DataFrames.

Both the request and its message envelope have a ``timestamp`` column. To avoid the collision,
decoding prefixes envelope columns with ``msg_`` and leaves request columns unprefixed.
"""

from collections.abc import Sequence
from types import ModuleType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.formats import avro, json
from hitloom.schema import (
    ENVELOPE_COLUMNS,
    REQUEST_COLUMNS,
    REQUEST_TYPES,
    REQUIRED_COLUMNS,
)

_CODECS = {"avro": avro, "json": json}
WIRE_FORMATS = tuple(_CODECS)

# Sort key that orders a topic's messages across all partitions.
LOG_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")


def with_message_prefix(envelopes: DataFrame) -> DataFrame:
    """Prefix the envelope column names with ``msg_``."""
    return envelopes.withColumnsRenamed(
        {name: f"msg_{name}" for name in ENVELOPE_COLUMNS}
    )


def original_envelope_columns() -> list[Column]:
    """Return a decoded message's envelope columns, aliased to their unprefixed names."""
    return [F.col(f"msg_{name}").alias(name) for name in ENVELOPE_COLUMNS]


def arrival_seconds() -> Column:
    """Return a decoded message's arrival time in whole epoch seconds."""
    return F.unix_seconds("msg_timestamp")


def encode_messages(
    requests: DataFrame, wire_format: str, *extra_cols: Column | str
) -> DataFrame:
    """Encode each request as a message: uuid ``key``, serialized ``value`` and ``extra_cols``.

    A null in a required column fails the job, since no consumer could read that message.
    """

    def cast_and_validate(name: str) -> Column:
        value = F.col(name).cast(REQUEST_TYPES[name])
        null_error = F.raise_error(f"cannot publish a request without {name}")
        return F.coalesce(value, null_error) if name in REQUIRED_COLUMNS else value

    validated_df = requests.withColumns(
        {name: cast_and_validate(name) for name in REQUEST_COLUMNS}
    )
    key = F.col("uuid").cast("binary")
    value = _get_codec(wire_format).encode()
    return validated_df.select(key.alias("key"), value.alias("value"), *extra_cols)


def decode_messages(
    envelopes: DataFrame, wire_format: str, fields: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Decode each message into its envelope and either the request ``fields`` or an ``error``."""
    return _get_codec(wire_format).decode(
        with_message_prefix(envelopes), F.col("msg_value"), fields
    )


def decode_any_format(
    envelopes: DataFrame, fields: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Decode each message as JSON, falling back to Avro.

    ``wire_format`` holds the detected format. It and the ``fields`` are null if both decoders fail.
    """
    messages = with_message_prefix(envelopes)
    json_decoded = json.decode(messages, F.col("msg_value"), fields).select(
        *messages.columns,
        F.when(F.col("error").isNull(), F.struct(*fields)).alias("_json"),
    )
    is_json = F.col("_json").isNotNull()
    return avro.decode(
        json_decoded, F.when(~is_json, F.col("msg_value")), fields
    ).select(
        *messages.columns,
        F.when(is_json, "json")
        .when(F.col("error").isNull(), "avro")
        .alias("wire_format"),
        *(F.coalesce(f"_json.{name}", name).alias(name) for name in fields),
    )


def filter_valid_messages(decoded_df: DataFrame, strict: bool = False) -> DataFrame:
    """Keep the successfully decoded messages. If ``strict``, an invalid message fails the job.

    Invalid messages have a null user agent, so without this filter they would be counted as
    requests with no user agent.
    """
    is_valid = F.col("error").isNull()
    if strict:
        error_message = F.format_string(
            "invalid message (%s) in topic %s, partition %s, offset %s",
            *("error", "msg_topic", "msg_partition", "msg_offset"),
        )
        is_valid = F.assert_true(is_valid, error_message).isNull()
    return decoded_df.filter(is_valid).drop("error")


def decode_valid_messages(
    envelopes: DataFrame,
    wire_format: str,
    fields: Sequence[str] = REQUEST_COLUMNS,
    strict: bool = False,
) -> DataFrame:
    """Decode messages and return the valid ones with their envelope and request ``fields``."""
    return filter_valid_messages(
        decode_messages(envelopes, wire_format, fields), strict
    )


def _get_codec(wire_format: str) -> ModuleType:
    if wire_format not in _CODECS:
        raise ValueError(
            f"the wire format must be one of {WIRE_FORMATS}, not {wire_format!r}"
        )
    return _CODECS[wire_format]
