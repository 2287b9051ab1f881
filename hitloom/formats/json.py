"""Encode and decode JSON requests, where the user agent is the optional ``userAgent`` field.

A payload is valid if it is exactly one standard JSON object in valid UTF-8 with correctly typed
fields. Unknown fields are ignored, and the last value is used for duplicate keys.

Parsing uses ``from_json``, which is too lenient in two ways:

* It ignores anything after the first value. To detect trailing content, a sentinel field
  (``_seal``) holding a hash of the payload is inserted before the final brace. The parser only
  sees the sentinel if that brace closes the top-level object.
* It coerces any value into a string column, and cannot tell whether a mistyped field was
  overridden by a valid duplicate key. The few payloads that may be affected are reparsed with an
  all-string schema and a marker prefix on every JSON string, which reveals each field's type.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.formats.common import (
    BAD_UTF8,
    EMPTY,
    MALFORMED,
    MISSING,
    prevent_pushdown,
    select_with_error,
)
from hitloom.schema import (
    REQUEST_COLUMNS,
    REQUEST_TYPES,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    WIRE_NAMES,
)

BAD_MEMBER = "bad_member"

_STANDARD_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}
_WHITE_SPACE = " \t\r\n"
# Matches a non-string JSON value that has been coerced into a string column.
_OTHER_VALUE = r'\A(?:[\[{"]|(?:true|false|-?[0-9]++\.?[0-9]*+(?:[eE][-+]?[0-9]++)?)\z)'
_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_MARK = "s"


def encode() -> Column:
    """Serialize the request columns to JSON bytes, omitting a null user agent."""
    record = F.struct(
        *(F.col(name).alias(wire_name) for name, wire_name in WIRE_NAMES.items())
    )
    return F.to_json(record, {"ignoreNullFields": "true"}).cast("binary")


def decode(
    rows: DataFrame, payload: Column, fields: Sequence[str] = REQUEST_COLUMNS
) -> DataFrame:
    """Parse the JSON bytes in ``payload``, adding the ``error`` and ``fields`` columns."""
    text = payload.cast("string")
    sentinel = F.xxhash64(payload).cast("string")
    columns = {
        name: F.col(f"_record.{wire_name}") for name, wire_name in WIRE_NAMES.items()
    }
    missing_required = reduce(
        or_, (columns[name].isNull() for name in REQUIRED_COLUMNS)
    )
    needs_type_check = F.col("_record._corrupt").isNotNull() | reduce(
        or_, (columns[name].rlike(_OTHER_VALUE) for name in TEXT_COLUMNS)
    )
    prefixed_json = F.regexp_replace("_sealed", _STRING, f'"{_MARK}$1"')
    string_record = _parse_json(
        prefixed_json, dict.fromkeys(REQUEST_COLUMNS, "string"), _MARK
    )
    # Spark skips codegen for the argument of from_json, so add the sentinel in a separate step.
    parsed = (
        rows.withColumn("_sealed", prevent_pushdown(_sealed(text, sentinel)))
        .withColumn("_record", _parse_json("_sealed", REQUEST_TYPES))
        .withColumn(
            "_texts", F.when(~missing_required & needs_type_check, string_record)
        )
    )

    parse_error = (
        F.when(payload.isNull(), MISSING)
        .when(F.length(payload) == 0, EMPTY)
        .when(~F.is_valid_utf8(text), BAD_UTF8)
        .otherwise(MALFORMED)
    )
    error = (
        F.when(~F.col("_record._seal").eqNullSafe(sentinel), parse_error)
        .when(missing_required, BAD_MEMBER)
        .when(F.col("_texts").isNull(), None)
        .when(F.col("_texts._corrupt").isNotNull(), MALFORMED)
        .when(~_has_valid_types("_texts"), BAD_MEMBER)
    )
    return select_with_error(
        parsed, rows.columns, error, {name: columns[name] for name in fields}
    )


def _sealed(text: Column, sentinel: Column) -> Column:
    """Append the sentinel field. Return null unless ``text`` is valid UTF-8 ending in a brace."""
    trimmed = F.when(text.endswith("}"), text).otherwise(
        F.rtrim(text, F.lit(_WHITE_SPACE))
    )
    unclosed = F.substring(trimmed.cast("binary"), 1, F.octet_length(trimmed) - 1).cast(
        "string"
    )
    with_sentinel = F.concat(unclosed, F.lit(',"_seal":"'), sentinel, F.lit('"}'))
    return F.when(F.is_valid_utf8(text) & trimmed.endswith("}"), with_sentinel)


def _parse_json(
    json_col: Column | str, types: dict[str, str], prefix: str = ""
) -> Column:
    fields_ddl = ", ".join(
        f"{prefix}{WIRE_NAMES[name]} {dtype}" for name, dtype in types.items()
    )
    return F.from_json(
        json_col, f"{fields_ddl}, {prefix}_seal string, _corrupt string", _STANDARD_JSON
    )


def _has_valid_types(texts: str) -> Column:
    def has_type(name: str, dtype: str) -> Column:
        text = F.col(f"{texts}.{_MARK}{WIRE_NAMES[name]}")
        if dtype == "string":
            return text.isNull() | text.startswith(_MARK)
        # A number that overflows a double is parsed as "Infinity", including the quotes.
        return F.btrim(text, F.lit('"')).try_cast(dtype).isNotNull()

    return reduce(
        and_, (has_type(name, dtype) for name, dtype in REQUEST_TYPES.items())
    )
