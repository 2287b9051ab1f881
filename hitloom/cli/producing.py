"""Commands that generate, publish and export requests."""

from argparse import Namespace

from pyspark.sql import SparkSession

from hitloom.cli.commands import (
    TOPIC_ADDRESS_HELP,
    TRIGGER_INTERVAL,
    WIRE_FORMAT_JSON,
    OUTPUT,
    REQUESTS,
    TOPIC,
    command,
    option,
)
from hitloom.jobs import generate, writer_schema
from hitloom.jobs.publish import publish_requests, republish_missing_requests
from hitloom.schema import REQUEST_SCHEMA
from hitloom.sources.csv_files import export_csv
from hitloom.sources.datasets import read_with_schema_check, stream_parquet
from hitloom.sources.topics import open_topic
from hitloom.streaming import landing
from hitloom.streaming.runner import StreamConfig

_GENERATOR = (
    option("--agents", "Parquet table with the column user_agent"),
    option(
        "--seed",
        "the same seed gives the same rows",
        type=int,
        default=generate.GeneratorConfig.seed,
    ),
    option(
        "--host", "host of the generated URLs", default=generate.GeneratorConfig.host
    ),
)


@command(
    "generate",
    option("--rows", "number of requests", type=int),
    *_GENERATOR,
    option(
        "--start",
        "first timestamp in epoch seconds",
        type=int,
        default=generate.GeneratorConfig.start,
    ),
    TOPIC,
    WIRE_FORMAT_JSON,
)
def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate unsalted synthetic requests and publish them."""
    config = generate.GeneratorConfig(args.rows, args.seed, args.host, args.start)
    agents = read_with_schema_check(spark, args.agents, "user_agent string")
    requests = generate.generate_requests(config, agents)
    print(publish_requests(requests, open_topic(args.topic), args.wire_format))


@command(
    "export-salted",
    option(
        "--rows", "number of requests", type=int, default=generate.SALTED_EXPORT_ROWS
    ),
    *_GENERATOR,
    option("--words", "Parquet table with the column word"),
    OUTPUT,
)
def _export_salted(spark: SparkSession, args: Namespace) -> None:
    """Generate requests whose price and latitude depend on the browser, and export them as CSV."""
    config = generate.GeneratorConfig(args.rows, args.seed, args.host)
    agents = read_with_schema_check(spark, args.agents, "user_agent string")
    words = read_with_schema_check(spark, args.words, "word string")
    export_csv(generate.generate_salted_requests(config, agents, words), args.output)


@command("export", REQUESTS, OUTPUT)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export stored requests as CSV."""
    export_csv(
        read_with_schema_check(spark, args.requests, REQUEST_SCHEMA), args.output
    )


@command(
    "publish",
    REQUESTS,
    TOPIC,
    WIRE_FORMAT_JSON,
    option(
        "--checkpoint",
        "remember here which files were published, to skip them",
        default=None,
    ),
    TRIGGER_INTERVAL,
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish stored requests."""
    topic = open_topic(args.topic)
    if args.checkpoint:
        stream = stream_parquet(spark, args.requests, REQUEST_SCHEMA)
        stream_config = StreamConfig(args.checkpoint, args.every)
        landing.start_publishing(stream, topic, stream_config, args.wire_format).wait()
    elif args.every is not None:
        raise ValueError("a job that keeps running needs a checkpoint")
    else:
        requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
        print(publish_requests(requests, topic, args.wire_format))


@command(
    "republish",
    REQUESTS,
    TOPIC,
    WIRE_FORMAT_JSON,
    option("--target", TOPIC_ADDRESS_HELP),
)
def _republish(spark: SparkSession, args: Namespace) -> None:
    """Republish stored requests that are missing or corrupt in a topic to a repair topic."""
    requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
    log = open_topic(args.topic).read(spark)
    print(
        republish_missing_requests(
            requests, log, open_topic(args.target), args.wire_format
        )
    )


@command("publish-schema", TOPIC, option("--file", "file to write the schema to"))
def _publish_schema(spark: SparkSession, args: Namespace) -> None:
    """Write the Avro schema for other consumers and show each field's encoded size in a topic."""
    writer_schema.publish_schema(spark, args.file)
    writer_schema.compute_field_usage(
        open_topic(args.topic).read(spark), args.file
    ).show()
