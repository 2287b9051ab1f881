"""Request archiving and topic log compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.epochs import event_day
from hitloom.operators.dedupe import deduplicate_requests, latest_message_per_key
from hitloom.operators.messages import original_envelope_columns, with_message_prefix
from hitloom.schema import ENVELOPE_COLUMNS
from hitloom.sources.datasets import write_parquet
from hitloom.sources.outputs import overwrite_day_partitions


def archive_requests(requests: DataFrame, path: str) -> DataFrame:
    """Deduplicate requests and overwrite the matching day partitions of the archive.

    Requests with an out-of-range timestamp go to the ``undated`` partition. Returns a manifest with
    one row per input day, whose output statistics are read back from the archive.
    """
    day = event_day(F.col("timestamp")).alias("event_day")
    archive = overwrite_day_partitions(
        deduplicate_requests(requests).select("*", day), path
    )

    input_counts = requests.groupBy(day).agg(F.count("*").alias("rows_in"))
    output_stats = archive.groupBy("event_day").agg(
        F.count("*").alias("rows_written"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return input_counts.join(output_stats, "event_day")


def compact_log(envelopes: DataFrame, path: str) -> DataFrame:
    """Write the latest message per key to a new log at ``path`` and return the written log.

    Keys whose latest value is null (a tombstone) and messages without a key are dropped. Envelopes
    are unchanged. An extra ``superseded`` column, ignored by topic readers, counts the earlier
    messages that each retained message replaces.
    """
    messages = with_message_prefix(envelopes.filter(F.col("key").isNotNull()))
    non_key_columns = [f"msg_{name}" for name in ENVELOPE_COLUMNS if name != "key"]
    compacted = latest_message_per_key(messages, "msg_key", non_key_columns).filter(
        F.col("msg_value").isNotNull()
    )
    superseded = (F.col("messages") - 1).alias("superseded")
    return write_parquet(
        compacted.select(*original_envelope_columns(), superseded), path
    )
