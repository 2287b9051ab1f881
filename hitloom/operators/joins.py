"""Join strategies chosen from measured input sizes.

Adaptive query execution (AQE) only learns the size of each side after shuffling both, and it splits
skewed keys by input bytes rather than output rows. Inputs measured here are read more than once,
so they should be cached, checkpointed or written to storage first.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from hitloom.sources.scratch import checkpoint_dataframe

BROADCAST_LIMIT_BYTES = 32 * 2**20
TILE_ROWS = 2_000

_SALTED_KEYS = 10_000
_SALTS_PER_TASK = 8

# Per-row hash table overhead, in addition to the row's fields.
_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8


class SizeEstimate(NamedTuple):
    rows: int
    bytes: int


def measure(rows: DataFrame) -> SizeEstimate:
    """Return the row count and estimated broadcast size of ``rows``."""
    row_bytes = _ROW_OVERHEAD_BYTES + _variable_length_bytes(
        F.struct(*rows.columns), rows.schema
    )
    return SizeEstimate(
        *rows.agg(F.count("*"), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    )


def broadcast_if_small(
    rows: DataFrame, limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``rows`` if the estimated size is at most ``limit`` bytes.

    Larger inputs are returned without a hint, for a regular shuffle join.
    """
    return F.broadcast(rows) if measure(rows).bytes <= limit else rows


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    limit: int = BROADCAST_LIMIT_BYTES,
    asked_by: DataFrame | None = None,
) -> DataFrame:
    """Like ``salted_lookup_join``, but broadcast ``lookup_df`` if it fits in ``limit`` bytes."""
    if measure(lookup_df).bytes <= limit:
        return rows.join(F.broadcast(lookup_df), list(keys), "left")
    return salted_lookup_join(rows, lookup_df, keys, spread_by, asked_by)


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    asked_by: DataFrame | None = None,
) -> DataFrame:
    """Left join to ``lookup_df`` (one row per key), salting to spread hot keys across all tasks.

    The salt is derived from ``spread_by``, which must vary within a key. Each lookup row is
    replicated only for the salts that occur with its key. Finding those takes a second scan of
    ``rows``; ``asked_by`` can supply the same rows in a cheaper form, e.g. before other lookups.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(_get_shuffle_partitions(rows))).alias(
        "_salt"
    )
    salted_keys = (
        (rows if asked_by is None else asked_by).select(*keys, salt).distinct()
    )
    salted_lookup = salted_keys.join(lookup_df, list(keys))
    return (
        rows.select("*", salt)
        .join(salted_lookup, [*keys, "_salt"], "left")
        .drop("_salt")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key_counts: DataFrame,
    spread_by: Column | str,
    salt_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join to ``lookup_df`` (one row per key) when ``rows`` is too large to scan twice.

    ``key_counts`` holds the join keys and the row ``count`` per key. The hottest keys get one salt
    per ``salt_rows`` rows; no other key can account for more than 1/10,000 of the rows.
    """
    keys = key_counts.drop("count").columns
    count = F.col("count")
    hot_keys = (
        key_counts.filter(count > salt_rows)
        .orderBy(count.desc(), *keys)
        .limit(_SALTED_KEYS)
    )
    salts_needed = F.least(
        F.ceil(count / salt_rows),
        F.lit(_SALTS_PER_TASK * _get_shuffle_partitions(rows)),
    )
    salt_counts = F.broadcast(hot_keys.select(*keys, salts_needed.alias("_salts")))
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts, keys, "left").select(
            *df.columns, salt.alias("_salt")
        )

    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts))
    return salted_df.join(replicated_lookup, [*keys, "_salt"]).drop("_salt")


def prefilter_by_keys(
    df: DataFrame,
    incremental_df: DataFrame,
    key: str,
    limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Drop rows of ``df`` that cannot match ``incremental_df`` in a later join on ``key``.

    Uses a broadcast semi join on the key hashes if they fit in ``limit`` bytes. Otherwise ``df`` is
    returned unfiltered, which does not change the result of the later join.
    """
    key_hashes = incremental_df.select(F.xxhash64(key).alias("_hash"))
    if measure(key_hashes).bytes > limit:
        return df
    return df.join(
        F.broadcast(key_hashes), F.xxhash64(key) == F.col("_hash"), "left_semi"
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int = TILE_ROWS
) -> DataFrame:
    """Inner join two DataFrames, spreading the output of each hot key across many tasks.

    Each side of a hot key is salted into buckets of about ``tile`` rows. Every combination of a
    left and a right bucket forms a *tile*, and each matching row pair falls in exactly one tile.
    """
    is_left = F.col("_is_left")
    tagged_keys = left.select(*keys, F.lit(True).alias("_is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    salt_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if(is_left) / tile).alias("_left"),
        F.ceil(F.count_if(~is_left) / tile).alias("_right"),
    )
    hot_keys = salt_counts.filter(F.greatest("_left", "_right") > 1)
    if hot_keys.isEmpty():
        return left.join(right, list(keys))
    hot_keys = broadcast_if_small(checkpoint_dataframe(hot_keys))

    def assign_tiles(rows: DataFrame, own_col: str, other_col: str) -> DataFrame:
        own_salt = F.pmod(F.xxhash64(*rows.columns), F.coalesce(own_col, F.lit(1)))
        other_salts = F.explode(
            F.sequence(F.lit(0), F.coalesce(other_col, F.lit(1)) - 1)
        )
        candidates = rows.join(hot_keys, list(keys), "left").filter(
            ~F.col(other_col).eqNullSafe(0)
        )
        return candidates.select(
            *rows.columns, own_salt.alias(own_col), other_salts.alias(other_col)
        )

    left = assign_tiles(left, "_left", "_right")
    right = assign_tiles(right, "_right", "_left")
    return left.join(right, [*keys, "_left", "_right"]).drop("_left", "_right")


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _variable_length_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its own fixed-width field or element slot."""
    size = F.lit(0).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        size = F.octet_length(value)
    elif isinstance(kind, StructType):
        for field in kind:
            size += _SLOT_BYTES + _variable_length_bytes(
                value[field.name], field.dataType
            )
    elif isinstance(kind, ArrayType):
        element_type = kind.elementType
        size = F.aggregate(
            value,
            size,
            lambda acc, x: acc + _SLOT_BYTES + _variable_length_bytes(x, element_type),
        )
    return F.coalesce(size, F.lit(0))
