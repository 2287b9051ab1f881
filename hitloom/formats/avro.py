"""Encode and decode raw Avro: no container header, schema registry prefix or trailing bytes.

These records are not self-describing, so other consumers need ``WRITER_SCHEMA`` to read them.

Spark's ``from_avro`` requires a separate package and accepts trailing bytes and invalid UTF-8,
which would let corrupt messages through. Encoding and decoding therefore use Arrow UDFs.
"""

import json
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.formats import avro_batches
from hitloom.formats.common import prevent_pushdown
from hitloom.schema import REQUEST_COLUMNS, REQUEST_TYPES, REQUIRED_COLUMNS, WIRE_NAMES

# Pickle the batch functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro_batches)


def _build_field_schema(column: str) -> dict:
    avro_type = {"bigint": "long"}.get(REQUEST_TYPES[column], REQUEST_TYPES[column])
    if column in REQUIRED_COLUMNS:
        return {"name": WIRE_NAMES[column], "type": avro_type}
    return {"name": WIRE_NAMES[column], "type": ["null", avro_type], "default": None}


WRITER_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "Request",
        "namespace": "hitloom",
        "fields": [_build_field_schema(column) for column in REQUEST_COLUMNS],
    },
    indent=2,
)


def encode() -> Column:
    """Serialize the request columns to Avro bytes."""

    @F.arrow_udf("binary")
    def encode_avro(requests: pa.Array) -> pa.Array:
        return avro_batches.encode_batch(requests)

    return encode_avro(F.struct(*REQUEST_COLUMNS))


def decode(
    rows: DataFrame, payload: Column, fields: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Decode the Avro bytes in ``payload``, adding the ``error`` and ``fields`` columns.

    The whole record is always validated; selecting fewer fields only reduces data transfer.
    """
    schema = ", ".join(
        ["error string", *(f"{name} {REQUEST_TYPES[name]}" for name in fields)]
    )

    @F.arrow_udf(schema)
    def decode_avro(values: pa.Array) -> pa.Array:
        return avro_batches.decode_batch(values, fields)

    decoded = rows.withColumn("_record", prevent_pushdown(decode_avro(payload)))
    return decoded.select(*rows.columns, "_record.*")


def field_sizes(payload: Column) -> Column:
    """Return each field's ``present`` flag and size in ``bytes`` (false and 0 if undecodable)."""
    field_ddls = (
        f"{name} struct<present: boolean, bytes: bigint>" for name in REQUEST_COLUMNS
    )

    @F.arrow_udf(", ".join(field_ddls))
    def measure_avro(values: pa.Array) -> pa.Array:
        return avro_batches.measure_field_sizes(values)

    return measure_avro(payload)
