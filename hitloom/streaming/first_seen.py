"""Streaming deduplication: unique requests and alerts for new user agents.

A key is written by the first micro-batch that contains it. Micro-batches need not follow log order
across partitions, so a later batch may contain an earlier message, which is then upserted over the
existing row. The result is therefore independent of micro-batch boundaries. The only state needed
is each key and its log position, which a job reads from its own output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy
from hitloom.operators.dedupe import first_message_per_key
from hitloom.operators.joins import prefilter_by_keys
from hitloom.operators.messages import LOG_ORDER, arrival_seconds
from hitloom.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from hitloom.sources.scratch import cached
from hitloom.sources.tables import UpsertTable, BatchLabel
from hitloom.streaming.runner import StreamConfig, StreamJob, for_each_batch

_LOG_POSITION_SCHEMA = (
    "msg_partition int, msg_offset bigint, msg_timestamp timestamp_ltz"
)


def unique_requests(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of one request per uuid, with its first valid message's position and time."""
    return UpsertTable(
        spark, path, f"{REQUEST_SCHEMA}, {_LOG_POSITION_SCHEMA}", ["uuid"]
    )


def start_dedupe(
    envelopes: DataFrame, intake: IngestPolicy, output: str, schedule: StreamConfig
) -> StreamJob:
    """Deduplicate by uuid, keeping the first valid message however late its duplicates arrive."""
    table = unique_requests(envelopes.sparkSession, output)
    value_columns = [name for name in REQUEST_COLUMNS if name != "uuid"]

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, REQUEST_COLUMNS, label) as messages:
            _write_first_occurrences(
                _first_occurrences(messages, "uuid", value_columns), table, label
            )

    return for_each_batch(envelopes, process_batch, schedule)


def agent_alerts(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of unknown user agents, with the time, request and position of first sighting."""
    schema = f"user_agent string, first_seen bigint, uuid string, ip string, {_LOG_POSITION_SCHEMA}"
    return UpsertTable(spark, path, schema, ["user_agent"])


def start_agent_alerts(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str,
    schedule: StreamConfig,
    known: DataFrame,
) -> StreamJob:
    """Emit one alert on the first occurrence of each user agent not in ``known.user_agent``."""
    table = agent_alerts(envelopes.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, ["user_agent", "uuid", "ip"], label) as messages:
            non_null_df = messages.filter(F.col("user_agent").isNotNull())
            first_seen_df = _first_occurrences(
                non_null_df, "user_agent", ["uuid", "ip"]
            )
            unknown_df = first_seen_df.join(known, "user_agent", "left_anti")
            _write_first_occurrences(
                unknown_df.withColumn("first_seen", arrival_seconds()), table, label
            )

    return for_each_batch(envelopes, process_batch, schedule)


def _first_occurrences(
    messages: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    return first_message_per_key(messages, [key], [*columns, *LOG_ORDER])


def _write_first_occurrences(
    candidates: DataFrame, table: UpsertTable, label: BatchLabel
) -> None:
    if not table.exists():
        table.append(candidates, label)
        return
    (key,), log_position = table.key, F.struct(*LOG_ORDER)
    with cached(candidates):
        existing_df = prefilter_by_keys(table.read_writes(), candidates, key)
        existing_df = existing_df.select(
            F.col(key).alias("seen_key"), log_position.alias("seen_at")
        )
        is_duplicate = (F.col("seen_key") == F.col(key)) & (
            F.col("seen_at") <= log_position
        )
        table.append(candidates.join(existing_df, is_duplicate, "left_anti"), label)
