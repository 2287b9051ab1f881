"""Commands that load and maintain tables."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from hitloom.cli.commands import (
    WIRE_FORMAT_AVRO,
    INTERVAL,
    WIRE_FORMAT_JSON,
    OUTPUT,
    QUARANTINE,
    REQUESTS,
    SHOW,
    TOPIC,
    command,
    option,
)
from hitloom.intake import IngestPolicy, quarantine_table
from hitloom.jobs import archive, load, upsert, versions
from hitloom.jobs.summaries import DailyAgentCounts
from hitloom.jobs.warehouse import Warehouse
from hitloom.schema import CSV_RECORD_SCHEMA, REQUEST_SCHEMA
from hitloom.sources.datasets import read_with_schema_check
from hitloom.sources.topics import open_topic

_LOAD_NUMBER = option("--load", "number to mark the new facts with", type=int)


@command("backfill", TOPIC, WIRE_FORMAT_AVRO, OUTPUT, INTERVAL, SHOW)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill arrival-time batches that contain only valid messages, and list the failed ones."""
    log = open_topic(args.topic).read(spark)
    batches = load.backfill_valid_batches(
        log, args.output, args.wire_format, args.interval
    )
    batches.filter("status = 'failed'").orderBy("batch_start").show(args.show)


@command(
    "import-csv",
    option("--records", "Parquet table of raw CSV records"),
    OUTPUT,
    QUARANTINE,
)
def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Load CSV records into a request table and quarantine the invalid ones."""
    records = read_with_schema_check(spark, args.records, CSV_RECORD_SCHEMA)
    _print_split_counts(*load.import_csv_records(records, args.output, args.quarantine))


@command("validate", REQUESTS, OUTPUT, QUARANTINE)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Validate the fields of stored requests and split them into valid and invalid rows."""
    requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
    _print_split_counts(*load.split_by_validity(requests, args.output, args.quarantine))


@command("recover", QUARANTINE, OUTPUT)
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Recover quarantined messages that are valid requests in the other wire format."""
    table = load.recover_misrouted(
        quarantine_table(spark, args.quarantine).read(), args.output
    )
    print(f"{table.read().count()} requests recovered so far")


@command(
    "upsert",
    TOPIC,
    WIRE_FORMAT_AVRO,
    OUTPUT,
    option("--quarantine", "folder for invalid messages"),
)
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert a topic's messages into a table with one row per request."""
    log = open_topic(args.topic).read(spark)
    policy = IngestPolicy(args.wire_format, args.quarantine)
    upsert.upsert_messages(log, policy, args.output).groupBy("outcome").count().show()


@command("daily-counts", REQUESTS, TOPIC, WIRE_FORMAT_JSON, OUTPUT)
def _daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Update daily user agent counts from a topic. The first run also counts stored requests."""
    requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
    daily_counts = DailyAgentCounts(spark, args.output)
    daily_counts.start(requests)
    rewritten_days = daily_counts.refresh(
        requests, open_topic(args.topic).read(spark), args.wire_format
    )
    print(f"days rewritten: {', '.join(rewritten_days) or 'none'}")


@command("archive", REQUESTS, OUTPUT, SHOW)
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive deduplicated requests, partitioned by event day."""
    requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
    archive.archive_requests(requests, args.output).orderBy("event_day").show(args.show)


@command("compact-log", TOPIC, OUTPUT)
def _compact_log(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted log containing the latest message for each key."""
    archive.compact_log(open_topic(args.topic).read(spark), args.output)


@command("history", TOPIC, WIRE_FORMAT_AVRO, OUTPUT)
def _history(spark: SparkSession, args: Namespace) -> None:
    """Write every version of each request with its validity interval."""
    log = open_topic(args.topic).read(spark)
    versions.write_history(log, args.wire_format, args.output).groupBy(
        "ended_by"
    ).count().show()


@command("warehouse-requests", REQUESTS, OUTPUT, _LOAD_NUMBER)
def _warehouse_requests(spark: SparkSession, args: Namespace) -> None:
    """Load stored requests into a star schema."""
    requests = read_with_schema_check(spark, args.requests, REQUEST_SCHEMA)
    Warehouse(spark, args.output).load_requests(requests, args.load)


@command("warehouse-topic", TOPIC, WIRE_FORMAT_JSON, OUTPUT, QUARANTINE, _LOAD_NUMBER)
def _warehouse_topic(spark: SparkSession, args: Namespace) -> None:
    """Load requests from a topic into a star schema."""
    log = open_topic(args.topic).read(spark)
    policy = IngestPolicy(args.wire_format, args.quarantine)
    Warehouse(spark, args.output).load_messages(log, policy, args.load)


def _print_split_counts(accepted: DataFrame, rejected: DataFrame) -> None:
    print(f"{accepted.count()} rows accepted, {rejected.count()} rejected")
