"""Test the Kafka transport through Spark using a fake connector.

No broker is required. The fake data source has the Kafka connector's schema, serves three
messages, and records the options and rows it receives.
"""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from hitloom.intake import IngestPolicy
from hitloom.jobs.publish import publish_requests
from hitloom.sources.topics import open_topic, read_topic_text
from hitloom.streaming.leaderboards import agent_board, start_agent_leaderboard
from hitloom.streaming.runner import StreamConfig
from tests.plain_codecs import to_json
from tests.support import Request, make_requests_df, collect_tuples

TOPIC = open_topic("kafka://a:9092/clicks?kafka.security.protocol=SSL", per_trigger=500)
# Spark lowercases option names before passing them to a data source.
CONNECTION_OPTIONS = {
    "kafka.bootstrap.servers": "a:9092",
    "kafka.security.protocol": "SSL",
}
SUBSCRIPTION_OPTIONS = {
    **CONNECTION_OPTIONS,
    "subscribe": "clicks",
    "startingoffsets": "earliest",
    "maxrecordsperpartition": "1000000",
}


def utc_from_epoch(seconds):
    return datetime.fromtimestamp(seconds, timezone.utc)


@pytest.fixture
def given_options(spark, tmp_path, monkeypatch):
    """Register the fake Kafka source and return a getter for the options it last received."""
    value = to_json(Request(user_agent="Opera"))
    messages = [
        (b"id", value, "clicks", 0, offset, utc_from_epoch(offset), 1)
        for offset in (6, 7, 9)
    ]

    class FakeReader(DataSourceReader):
        def read(self, partition):
            return iter(messages)

    class FakeStreamReader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            return iter(messages[start["next"] :]), {"next": len(messages)}

        def readBetweenOffsets(self, start, end):
            return iter(messages[start["next"] : end["next"]])

    class FakeWriter(DataSourceWriter):
        def write(self, rows):
            for key, payload in rows:
                (tmp_path / f"sent-{key.decode()}").write_bytes(payload)
            return WriterCommitMessage()

    class FakeKafkaSource(DataSource):
        def __init__(self, options):
            super().__init__(options)
            (tmp_path / "options.json").write_text(json.dumps(dict(options)))

        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint, "
                "timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeReader()

        def simpleStreamReader(self, schema):
            return FakeStreamReader()

        def writer(self, schema, overwrite):
            return FakeWriter()

    spark.dataSource.register(FakeKafkaSource)
    monkeypatch.setattr("hitloom.sources.topics._KAFKA", FakeKafkaSource.name())
    return lambda: json.loads((tmp_path / "options.json").read_text())


def test_bounded_read_pushes_down_and_filters_by_time_range(spark, given_options):
    messages_df = read_topic_text(
        spark, TOPIC, utc_from_epoch(7), utc_from_epoch(8.0005)
    )
    assert [row.msg_offset for row in messages_df.collect()] == [7]
    assert given_options() == {
        **SUBSCRIPTION_OPTIONS,
        "startingtimestamp": "7000",
        "startingoffsetsbytimestampstrategy": "latest",
        "endingtimestamp": "8001",
    }


def test_streaming_read_updates_leaderboard(spark, tmp_path, given_options):
    config = StreamConfig(f"{tmp_path}/checkpoint", every=1)
    job = start_agent_leaderboard(
        TOPIC.stream(spark), IngestPolicy("json"), f"{tmp_path}/out", config
    )
    job.query.processAllAvailable()
    job.stop()
    assert collect_tuples(agent_board(spark, f"{tmp_path}/out").read()) == [
        ("Opera", 3, 1)
    ]
    assert given_options() == {**SUBSCRIPTION_OPTIONS, "maxoffsetspertrigger": "500"}


def test_publishing_sends_keys_and_values(spark, tmp_path, given_options):
    assert (
        publish_requests(make_requests_df(spark, map(Request, "ab")), TOPIC).messages
        == 2
    )
    assert (tmp_path / "sent-b").read_bytes() == to_json(Request("b"))
    assert given_options() == {**CONNECTION_OPTIONS, "topic": "clicks"}
