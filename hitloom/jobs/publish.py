"""Publish stored requests to a topic."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.messages import decode_valid_messages, encode_messages
from hitloom.sources.topics import Topic

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Message count and elapsed time of a publish job."""

    messages: int
    seconds: float

    @property
    def messages_per_second(self) -> float:
        return self.messages / self.seconds

    def __str__(self) -> str:
        return (
            f"{self.messages} messages sent, {self.messages_per_second:.0f} per second"
        )


def publish_requests(
    requests: DataFrame, topic: Topic, wire_format: str = "json"
) -> PublishResult:
    """Append one message per row to ``topic``, keyed by uuid. A failed send fails the job."""
    start_time = time.perf_counter()
    observation = Observation()
    topic.send(
        encode_messages(requests, wire_format).observe(
            observation, F.count("*").alias("messages")
        )
    )
    result = PublishResult(
        observation.get.get("messages", 0), time.perf_counter() - start_time
    )
    _log.info("%s: %s", topic.name, result)
    return result


def find_missing_requests(
    requests: DataFrame, envelopes: DataFrame, wire_format: str
) -> DataFrame:
    """Return the deduplicated stored requests that have no valid message in the topic.

    Only requests within the log's time range are expected to appear in it. That range is collected
    first so that it can be pushed down as a filter to the scan of ``requests``.
    """
    arrival_time = F.unix_seconds("timestamp")
    min_arrival, max_arrival = envelopes.agg(
        F.min(arrival_time), F.max(arrival_time)
    ).first()
    expected = requests.filter(F.col("timestamp").between(min_arrival, max_arrival))
    delivered = (
        decode_valid_messages(envelopes, wire_format, ["uuid"])
        .select("uuid")
        .distinct()
    )
    return deduplicate_requests(expected).join(delivered, "uuid", "left_anti")


def republish_missing_requests(
    requests: DataFrame,
    envelopes: DataFrame,
    repair_topic: Topic,
    wire_format: str = "json",
) -> PublishResult:
    """Publish requests that have no valid message in ``envelopes`` to ``repair_topic``."""
    missing = find_missing_requests(requests, envelopes, wire_format)
    return publish_requests(missing, repair_topic, wire_format)
