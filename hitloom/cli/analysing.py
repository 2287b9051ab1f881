"""Commands for data analysis, model training and scoring."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from hitloom.cli.commands import (
    CHECKPOINT,
    TRIGGER_INTERVAL,
    OUTPUT,
    OUTPUT_OR_PRINT,
    MAX_PER_TRIGGER,
    REQUESTS,
    SHOW,
    TOPIC,
    command,
    option,
)
from hitloom.models import browser
from hitloom.plans import PLANS
from hitloom.schema import CSV_RECORD_SCHEMA, REQUEST_SCHEMA
from hitloom.sources.datasets import read_with_schema_check, stream_parquet
from hitloom.sources.topics import open_topic, read_topic_text
from hitloom.streaming.runner import StreamConfig
from hitloom.streaming.scoring import start_scoring


@command(
    "run",
    option("--plan", "one of: %(choices)s", choices=sorted(PLANS), metavar="NAME"),
    option("--data", "folder with the tables as NAME.parquet"),
    OUTPUT_OR_PRINT,
    SHOW,
)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined plan on a dataset."""
    _write_or_show(PLANS[args.plan](spark, args.data), args)


@command(
    "dump",
    TOPIC,
    option(
        "--start",
        "first arrival time (ISO, UTC)",
        type=datetime.fromisoformat,
        default=None,
    ),
    option(
        "--end",
        "first arrival time left out",
        type=datetime.fromisoformat,
        default=None,
    ),
    OUTPUT_OR_PRINT,
    SHOW,
)
def _dump(spark: SparkSession, args: Namespace) -> None:
    """Read a topic in batch mode and show its values as text."""
    _write_or_show(
        read_topic_text(spark, open_topic(args.topic), args.start, args.end), args
    )


@command("train", REQUESTS, OUTPUT)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a browser family classifier on salted requests and save it to OUTPUT/model."""
    browser.train_and_evaluate(
        read_with_schema_check(spark, args.requests, REQUEST_SCHEMA), args.output
    )
    spark.read.parquet(f"{args.output}/accuracy").show()


@command(
    "score",
    option("--records", "Parquet table of raw CSV records"),
    option("--model", "folder of a saved browser model"),
    CHECKPOINT,
    TRIGGER_INTERVAL,
    MAX_PER_TRIGGER,
    OUTPUT,
)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Score a stream of exported records and flag those inconsistent with their declared browser."""
    records = stream_parquet(spark, args.records, CSV_RECORD_SCHEMA, args.per_trigger)
    start_scoring(
        records, args.model, args.output, StreamConfig(args.checkpoint, args.every)
    ).wait()


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
