"""Topics: logs of keyed messages, backed by Kafka or by a directory of Parquet files.

Both backends are read as DataFrames with the same seven *envelope* columns, so jobs can use them
interchangeably.
"""

import math
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.schema import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from hitloom.session import default_settings
from hitloom.sources.datasets import stream_parquet
from hitloom.sources.files import Location
from hitloom.sources.tables import BatchLabel

_KAFKA = "kafka"
_LOG_APPEND_TIME = 1
# monotonically_increasing_id() stores the row number within a task in its lower 33 bits.
_ROWS_PER_TASK = 2**33


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    ``options`` are passed through to the connector, for example ``kafka.security.protocol``.
    """

    brokers: str
    name: str
    messages_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the retained messages with an arrival time in ``[start, end)``."""
        options = self._source_options()
        if start:
            options["startingTimestamp"] = str(math.floor(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if end:
            options["endingTimestamp"] = str(math.ceil(end.timestamp() * 1000))
        messages = (
            spark.read.format(_KAFKA).options(**options).load().toDF(*ENVELOPE_COLUMNS)
        )
        return _filter_by_arrival_time(messages, start, end)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""
        options = self._source_options()
        if self.messages_per_trigger:
            options["maxOffsetsPerTrigger"] = str(self.messages_per_trigger)
        return (
            spark.readStream.format(_KAFKA)
            .options(**options)
            .load()
            .toDF(*ENVELOPE_COLUMNS)
        )

    def send(self, messages: DataFrame, label: BatchLabel | None = None) -> None:
        """Publish ``key`` and ``value``. Kafka assigns partitions and offsets; ``label`` is ignored."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            **self.options,
        }
        messages.select("key", "value").write.format(_KAFKA).options(**options).save(
            mode="append"
        )

    def _source_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # Split skewed partitions, or one holding a third of the topic is read by a single task.
            "maxRecordsPerPartition": "1000000",
            **self.options,
        }


@dataclass(frozen=True)
class FileTopic:
    """A Parquet-backed topic, for archived logs or for live use when no broker is available."""

    path: str
    files_per_trigger: int | None = None

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")

    def read(
        self,
        spark: SparkSession,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> DataFrame:
        """Read the retained messages with an arrival time in ``[start, end)``."""
        return _filter_by_arrival_time(
            spark.read.schema(ENVELOPE_SCHEMA).parquet(self.path), start, end
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest, picking up new files as they appear."""
        return stream_parquet(spark, self.path, ENVELOPE_SCHEMA, self.files_per_trigger)

    def send(self, messages: DataFrame, label: BatchLabel | None = None) -> None:
        """Append messages, filling in defaults for missing envelope columns.

        Each write task acts as a topic partition, and each call reserves an offset range above
        those of earlier calls. This keeps offsets unique and increasing without a shuffle.

        With a ``label``, the write is idempotent: messages are staged and then moved into place,
        so a retry only completes what an interrupted attempt left unfinished.
        """
        if label is None:
            self._write(messages, self.path)
            return
        topic_dir = Location(messages.sparkSession, self.path)
        batch_dir = topic_dir / "_batches" / f"{label.name}-{label.number}"
        if not batch_dir.exists():
            staging_dir = topic_dir / "_batches" / f"unfinished-{uuid.uuid4().hex}"
            self._write(messages, staging_dir.path)
            staging_dir.move_to(batch_dir)
        for name in batch_dir.names():
            if name.startswith("part-"):
                (batch_dir / name).move_to(topic_dir / name)

    def _write(self, messages: DataFrame, path: str) -> None:
        spark = messages.sparkSession
        base_offset = self._claim_number(spark) * _ROWS_PER_TASK
        defaults = {
            "topic": F.lit(self.name),
            "partition": F.spark_partition_id(),
            "offset": F.monotonically_increasing_id() % _ROWS_PER_TASK + base_offset,
            "timestamp": F.current_timestamp(),
            "timestamptype": F.lit(_LOG_APPEND_TIME),
        }
        missing_columns = {
            name: value
            for name, value in defaults.items()
            if name not in messages.columns
        }
        envelopes = messages.withColumns(missing_columns).select(*ENVELOPE_COLUMNS)
        # Spark's default timestamp encoding (INT96) has no statistics for data skipping.
        with default_settings(
            spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        ):
            envelopes.write.mode("append").parquet(path)

    def _claim_number(self, spark: SparkSession) -> int:
        sequence_number = Location(spark, f"{self.path}/_sends").count()
        Location(spark, f"{self.path}/_sends/{sequence_number}").create()
        return sequence_number


Topic = KafkaTopic | FileTopic


def open_topic(uri: str, per_trigger: int | None = None) -> Topic:
    """Open the topic at ``kafka://host:port[,host:port]/name[?option=value]`` or at a file path.

    ``per_trigger`` limits the micro-batch size, in messages for Kafka and in files for a path.
    """
    parsed_uri = urlsplit(uri)
    if parsed_uri.scheme != "kafka":
        return FileTopic(uri, per_trigger)
    topic_name = parsed_uri.path.strip("/")
    if not parsed_uri.netloc or not topic_name:
        raise ValueError(f"expected kafka://host:port/name, not {uri!r}")
    return KafkaTopic(
        parsed_uri.netloc, topic_name, per_trigger, dict(parse_qsl(parsed_uri.query))
    )


def read_topic_stream(
    spark: SparkSession, uri: str, per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to the topic at ``uri`` from its earliest message."""
    return open_topic(uri, per_trigger).stream(spark)


def read_topic_text(
    spark: SparkSession,
    topic: Topic,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Batch-read a topic and decode each value as text, to inspect a producer's raw payloads.

    Covers arrival times in ``[start, end)``; naive datetimes are treated as UTC. Invalid UTF-8
    bytes are replaced with U+FFFD, and ``well_formed`` is true if the value was valid UTF-8.
    """
    start, end = (
        bound.replace(tzinfo=bound.tzinfo or timezone.utc) if bound else None
        for bound in (start, end)
    )
    text = F.col("value").cast("string")
    return topic.read(spark, start, end).select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.make_valid_utf8(text).alias("text"),
        F.is_valid_utf8(text).alias("well_formed"),
    )


def _filter_by_arrival_time(
    messages: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    if start:
        messages = messages.filter(F.col("timestamp") >= start)
    if end:
        messages = messages.filter(F.col("timestamp") < end)
    return messages
