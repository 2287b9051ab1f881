"""Commands that run streaming jobs."""

import sys
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from hitloom.cli.commands import (
    TOPIC_ADDRESS_HELP,
    WIRE_FORMAT_AVRO,
    CHECKPOINT,
    TRIGGER_INTERVAL,
    INTERVAL,
    WIRE_FORMAT_JSON,
    OUTPUT,
    OUTPUT_OR_PRINT,
    MAX_PER_TRIGGER,
    REQUESTS,
    SHOW,
    TOPIC,
    command,
    option,
)
from hitloom.intake import IngestPolicy, quarantine_table
from hitloom.schema import REQUEST_SCHEMA
from hitloom.sources.datasets import read_with_schema_check, stream_parquet
from hitloom.sources.topics import Topic, open_topic, read_topic_stream
from hitloom.streaming import (
    counts,
    first_seen,
    landing,
    leaderboards,
    matching,
    sessions,
)
from hitloom.streaming.runner import StreamConfig, StreamJob

_CONSUMER = (
    TOPIC,
    CHECKPOINT,
    TRIGGER_INTERVAL,
    MAX_PER_TRIGGER,
    option(
        "--quarantine",
        "folder for invalid messages; else CHECKPOINT/invalid",
        default=None,
    ),
    option(
        "--strict",
        "fail at an invalid message instead",
        action="store_true",
        default=False,
    ),
)


@command("leaderboard", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT_OR_PRINT, SHOW)
def _leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain the all-time leaderboard of user agents."""
    _run_streaming_job(
        spark, args, leaderboards.start_agent_leaderboard, args.output, args.show
    )


@command("browser-leaderboard", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT_OR_PRINT, SHOW)
def _browser_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Maintain the all-time leaderboard of browsers."""
    _run_streaming_job(
        spark, args, leaderboards.start_browser_leaderboard, args.output, args.show
    )


@command("top-agents", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT, SHOW)
def _top_agents(spark: SparkSession, args: Namespace) -> None:
    """Track the most frequent user agents using fixed-size state."""
    _run_streaming_job(spark, args, leaderboards.start_top_agents, args.output)
    top_agents = leaderboards.read_top_agents(spark, args.output)
    top_agents.orderBy("estimate", ascending=False).show(args.show, truncate=False)


@command("batch-counts", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT_OR_PRINT, INTERVAL)
def _batch_counts(spark: SparkSession, args: Namespace) -> None:
    """Count user agents independently for each arrival-time batch."""
    _run_streaming_job(
        spark, args, counts.start_batch_counts, args.output, args.interval
    )


@command(
    "window-counts",
    *_CONSUMER,
    WIRE_FORMAT_AVRO,
    OUTPUT,
    option("--late-output", "folder for the requests that come too late"),
    INTERVAL,
)
def _window_counts(spark: SparkSession, args: Namespace) -> None:
    """Count user agents per event-time window and write late requests to a separate output."""
    _run_streaming_job(
        spark,
        args,
        counts.start_window_counts,
        args.output,
        args.late_output,
        args.interval,
    )


@command(
    "sliding-traffic", REQUESTS, CHECKPOINT, TRIGGER_INTERVAL, MAX_PER_TRIGGER, OUTPUT
)
def _sliding_traffic(spark: SparkSession, args: Namespace) -> None:
    """Track request count and mean price per browser family over sliding windows."""
    stream = stream_parquet(spark, args.requests, REQUEST_SCHEMA, args.per_trigger)
    counts.start_sliding_traffic(
        stream, args.output, StreamConfig(args.checkpoint, args.every)
    ).wait()


@command(
    "new-agents",
    *_CONSUMER,
    WIRE_FORMAT_AVRO,
    OUTPUT,
    option("--known", "Parquet table of known agents"),
)
def _new_agents(spark: SparkSession, args: Namespace) -> None:
    """Emit one alert for each unknown user agent."""
    known_agents = read_with_schema_check(spark, args.known, "user_agent string")
    _run_streaming_job(
        spark, args, first_seen.start_agent_alerts, args.output, known_agents
    )


@command("ingest", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid messages into a request table."""
    _run_streaming_job(spark, args, landing.start_ingest, args.output)


@command("dedupe", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT)
def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Ingest requests, deduplicating any that are resent."""
    _run_streaming_job(spark, args, first_seen.start_dedupe, args.output)


@command("sessions", *_CONSUMER, WIRE_FORMAT_AVRO, OUTPUT)
def _sessions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of client sessions from requests timestamped within a day of arrival."""
    _run_streaming_job(spark, args, sessions.start_sessions, args.output)


@command("bridge", *_CONSUMER, WIRE_FORMAT_JSON, option("--target", TOPIC_ADDRESS_HELP))
def _bridge(spark: SparkSession, args: Namespace) -> None:
    """Republish a topic's requests to an Avro topic."""
    _run_streaming_job(spark, args, landing.start_bridge, open_topic(args.target))


@command(
    "match",
    option("--json-topic", TOPIC_ADDRESS_HELP),
    option("--avro-topic", TOPIC_ADDRESS_HELP),
    CHECKPOINT,
    TRIGGER_INTERVAL,
    MAX_PER_TRIGGER,
    OUTPUT,
)
def _match(spark: SparkSession, args: Namespace) -> None:
    """Check that each JSON message has a match in the Avro topic."""
    json_stream = read_topic_stream(spark, args.json_topic, args.per_trigger)
    avro_stream = read_topic_stream(spark, args.avro_topic, args.per_trigger)
    matching.start_matching(
        json_stream, avro_stream, args.output, StreamConfig(args.checkpoint, args.every)
    ).wait()


@command("end-to-end", REQUESTS, TOPIC, WIRE_FORMAT_AVRO, CHECKPOINT, OUTPUT, SHOW)
def _end_to_end(spark: SparkSession, args: Namespace) -> None:
    """Publish stored requests, consume them in the same format, and rank their user agents."""
    requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
    topic = open_topic(args.topic)
    leaderboard = leaderboards.publish_and_rank(
        requests, topic, args.wire_format, args.output, args.checkpoint
    )
    leaderboard.orderBy("rank", "user_agent").show(args.show, truncate=False)


def _run_streaming_job(
    spark: SparkSession,
    args: Namespace,
    start: Callable[..., StreamJob],
    output: Topic | str | None,
    *more: object,
) -> None:
    """Run a streaming job on a topic. Invalid messages are never silently dropped."""
    quarantine_path = args.quarantine or (
        None if args.strict else f"{args.checkpoint}/invalid"
    )
    policy = IngestPolicy(args.wire_format, quarantine_path, args.strict)
    stream = read_topic_stream(spark, args.topic, args.per_trigger)
    start(
        stream, policy, output, StreamConfig(args.checkpoint, args.every), *more
    ).wait()
    if quarantine_path and (
        invalid_count := quarantine_table(spark, quarantine_path).read().count()
    ):
        warning = f"{invalid_count} messages are not valid {args.wire_format}; they are in {quarantine_path}"
        print(warning, file=sys.stderr)
