"""Build the version history (SCD Type 2) of each request from a topic's corrections and tombstones.

The data can be heavily skewed: one uuid may have a third of all messages. To avoid sorting them in
a single task, events are range-partitioned, sorted and split into blocks. Window functions run
either within one block or over one summary row per block.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import bucket_number
from hitloom.operators.messages import LOG_ORDER, decode_messages
from hitloom.operators.ranking import with_row_number
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.outputs import overwrite_parquet
from hitloom.sources.scratch import temporary_tables

BLOCK_EVENTS = 2**16

_BLOCK_KEYS = ["uuid", "block"]


def write_history(
    envelopes: DataFrame, wire_format: str, path: str, block_size: int = BLOCK_EVENTS
) -> DataFrame:
    """Write and return one row per ``version`` of each request, overwriting any previous history.

    A valid message opens a new version unless it matches the current one. A tombstone (null value)
    closes the current version of the uuid in its key. ``valid_from`` and ``valid_to`` are arrival
    times in epoch microseconds. ``ended_by`` is ``correction``, ``deletion``, or null while open.
    """
    with temporary_tables() as write_temp:
        events = with_row_number(
            write_temp(_parse_events(envelopes, wire_format)),
            ["uuid", *LOG_ORDER],
            "number",
        )
        return overwrite_parquet(
            _build_versions(write_temp(_detect_changes(events, block_size))), path
        )


def _parse_events(envelopes: DataFrame, wire_format: str) -> DataFrame:
    """Return valid messages with their ``content`` and tombstones with null ``content``."""
    is_valid = F.col("error").isNull()
    tombstone_key = F.when(F.col("msg_value").isNull(), F.col("msg_key").cast("string"))
    content = F.struct(*(name for name in REQUEST_COLUMNS if name != "uuid"))
    events = decode_messages(envelopes, wire_format).select(
        F.when(is_valid, F.col("uuid")).otherwise(tombstone_key).alias("uuid"),
        F.when(is_valid, content).alias("content"),
        *LOG_ORDER,
    )
    return events.filter(F.col("uuid").isNotNull())


def _detect_changes(events: DataFrame, block_size: int) -> DataFrame:
    """Return the events whose content differs from the previous event for the same uuid."""
    with_block = events.withColumn("block", bucket_number(F.col("number"), block_size))
    last_in_block = with_block.filter((F.col("number") + 1) % block_size == 0)
    carryover = last_in_block.select("uuid", F.col("block") + 1, "content").toDF(
        *_BLOCK_KEYS, "carried"
    )

    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("number")
    is_first = F.row_number().over(block_window) == 1
    previous_content = F.when(is_first, F.col("carried")).otherwise(
        F.lag("content").over(block_window)
    )
    with_previous = with_block.join(carryover, _BLOCK_KEYS, "left").withColumn(
        "before", previous_content
    )
    changes = with_previous.filter(~F.col("content").eqNullSafe(F.col("before")))
    return changes.select(
        *_BLOCK_KEYS, "number", F.unix_micros("msg_timestamp").alias("at"), "content"
    )


def _build_versions(changes: DataFrame) -> DataFrame:
    change_type = (
        F.when(F.col("content").isNull(), "deletion")
        .otherwise("correction")
        .alias("kind")
    )
    change = F.struct("number", "at", change_type)

    uuid_window = Window.partitionBy("uuid").orderBy("block")
    block_summaries = changes.groupBy(_BLOCK_KEYS).agg(
        F.min(change).alias("first"), F.count("content").alias("versions")
    )
    block_boundaries = block_summaries.select(
        *_BLOCK_KEYS,
        F.lead("first").over(uuid_window).alias("after_block"),
        (F.sum("versions").over(uuid_window) - F.col("versions")).alias(
            "versions_before"
        ),
    )

    block_window = Window.partitionBy(_BLOCK_KEYS).orderBy("number")
    next_change = F.coalesce(F.lead(change).over(block_window), "after_block")
    version = F.col("versions_before") + F.count("content").over(block_window)
    versioned = changes.join(block_boundaries, _BLOCK_KEYS).withColumns(
        {"ending": next_change, "version": version}
    )
    return versioned.filter(F.col("content").isNotNull()).select(
        "uuid",
        "content.*",
        "version",
        F.col("at").alias("valid_from"),
        F.col("ending.at").alias("valid_to"),
        F.col("ending.kind").alias("ended_by"),
    )
