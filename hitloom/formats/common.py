"""Error codes and helpers shared by the decoders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Format-independent error codes.
MISSING = "missing"
EMPTY = "empty"
BAD_UTF8 = "bad_utf8"
MALFORMED = "malformed"


def prevent_pushdown(expression: Column) -> Column:
    """Block predicate pushdown so that downstream filters don't recompute an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot push the filter below a generator, and this one yields exactly one row.
    """
    return F.explode(F.array(expression))


def select_with_error(
    df: DataFrame,
    passthrough_columns: list[str],
    error: Column,
    fields: Mapping[str, Column],
) -> DataFrame:
    """Select ``passthrough_columns``, ``error`` and ``fields``, nulling the fields on error."""
    is_valid = F.col("error").isNull()
    return df.withColumn("error", prevent_pushdown(error)).select(
        *passthrough_columns,
        "error",
        *(F.when(is_valid, value).alias(name) for name, value in fields.items())
    )
