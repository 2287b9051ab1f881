"""Stateless, shuffle-free jobs that move requests between streams, topics and tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy
from hitloom.operators.messages import encode_messages
from hitloom.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from hitloom.sources.tables import BatchLabel, Table
from hitloom.sources.topics import Topic
from hitloom.streaming.runner import StreamConfig, StreamJob, for_each_batch

LANDED_COLUMNS = (*REQUEST_COLUMNS, "msg_partition", "msg_offset")


def landed_requests(spark: SparkSession, path: str) -> Table:
    """Open the table of ingested requests, each with its source partition and offset."""
    return Table(spark, path, f"{REQUEST_SCHEMA}, msg_partition int, msg_offset bigint")


def start_ingest(
    envelopes: DataFrame, intake: IngestPolicy, output: str, schedule: StreamConfig
) -> StreamJob:
    """Append the request from each valid message to a table, exactly once per message."""
    table = landed_requests(envelopes.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, REQUEST_COLUMNS, label) as messages:
            table.append(messages.select(*LANDED_COLUMNS), label)

    return for_each_batch(envelopes, process_batch, schedule)


def start_publishing(
    requests: DataFrame, topic: Topic, schedule: StreamConfig, wire_format: str = "avro"
) -> StreamJob:
    """Publish a stream of requests to a topic, keyed by uuid.

    Interrupted batches are retried, which may create duplicates in Kafka but not in a file topic.
    """
    messages = encode_messages(requests, wire_format)
    return for_each_batch(messages, topic.send, schedule)


def start_bridge(
    envelopes: DataFrame,
    intake: IngestPolicy,
    topic: Topic,
    schedule: StreamConfig,
    wire_format: str = "avro",
) -> StreamJob:
    """Republish each valid message in ``wire_format``, keyed by request uuid.

    Delivery is at-least-once for Kafka and exactly-once for a file topic. A file topic also
    preserves the partition, offset and arrival time, so each message can be traced to its source.
    """
    metadata_fields = ("partition", "offset", "timestamp", "timestamptype")
    metadata_columns = [F.col(f"msg_{name}").alias(name) for name in metadata_fields]

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, REQUEST_COLUMNS, label) as messages:
            topic.send(encode_messages(messages, wire_format, *metadata_columns), label)

    return for_each_batch(envelopes, process_batch, schedule)
