"""Encode and decode CSV requests: eight optionally double-quoted fields, inner quotes doubled.

CSV cannot distinguish a null user agent from an empty one. Both are written as an empty field and
read back as null; all other values round-trip exactly.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.formats.common import (
    EMPTY,
    MALFORMED,
    MISSING,
    prevent_pushdown,
    select_with_error,
)
from hitloom.schema import (
    DOUBLE_COLUMNS,
    REQUEST_COLUMNS,
    REQUEST_SCHEMA,
    REQUEST_TYPES,
)

NUMBER_OUT_OF_RANGE = "number_out_of_range"

RECORD_END = "\r\n"
# Set lineSep explicitly so the parser doesn't normalize line breaks inside quoted fields.
PARSER_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": RECORD_END,
}

# Also quote a leading byte order mark, or readers would strip it from a file's first field.
_NEEDS_QUOTES = r'[",\r\n\ufeff]'

# Spark's parser repairs stray quotes and accepts padded or non-finite numbers, so each record is
# validated against a regex before parsing.
_INTEGER = r"[-+]?[0-9]++"
_DECIMAL = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?"
_FIELD = {
    "string": r'(?:(?:"[^"]*+")++|[^",\r\n]*+)',
    "bigint": f'(?:{_INTEGER}|"{_INTEGER}")',
    "double": f'(?:{_DECIMAL}|"{_DECIMAL}")',
}
_RECORD = r"\A" + ",".join(_FIELD[dtype] for dtype in REQUEST_TYPES.values()) + r"\z"


def encode() -> Column:
    """Serialize the request columns to a CSV record without a line terminator."""

    def encode_field(name: str) -> Column:
        text = F.col(name).cast("string")
        if REQUEST_TYPES[name] == "string":
            quoted = F.concat(
                F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
            )
            text = F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text)
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *map(encode_field, REQUEST_COLUMNS))


def decode(
    rows: DataFrame, payload: Column, fields: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Parse the CSV record in ``payload``, adding the ``error`` and ``fields`` columns."""
    record = F.when(
        payload.rlike(_RECORD), F.from_csv(payload, REQUEST_SCHEMA, PARSER_OPTIONS)
    )
    columns = {name: F.col(f"_record.{name}") for name in REQUEST_COLUMNS}
    has_overflow = columns["timestamp"].isNull() | reduce(
        or_, (F.abs(columns[name]) == float("inf") for name in DOUBLE_COLUMNS)
    )
    error = (
        F.when(payload.isNull(), MISSING)
        .when(payload == "", EMPTY)
        .when(F.col("_record").isNull(), MALFORMED)
        .when(has_overflow, NUMBER_OUT_OF_RANGE)
    )
    parsed = rows.withColumn("_record", prevent_pushdown(record))
    selected_fields = {
        name: restore_empty_string(name, columns[name]) for name in fields
    }
    return select_with_error(parsed, rows.columns, error, selected_fields)


def restore_empty_string(name: str, column: Column) -> Column:
    """Restore empty strings in non-nullable string columns, which the parser reads as null."""
    return F.coalesce(column, F.lit("")) if name in ("uuid", "origin", "ip") else column
