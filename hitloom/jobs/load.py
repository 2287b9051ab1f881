"""Load requests into tables, separating out invalid records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.formats import csv
from hitloom.functions.epochs import BATCH_SECONDS, floor_to_multiple
from hitloom.operators.joins import broadcast_if_small
from hitloom.operators.messages import (
    LOG_ORDER,
    decode_any_format,
    decode_messages,
    decode_valid_messages,
)
from hitloom.schema import (
    ENVELOPE_COLUMNS,
    LATITUDE_RANGE,
    LONGITUDE_RANGE,
    REQUEST_COLUMNS,
    REQUEST_SCHEMA,
    TIMESTAMP_RANGE,
)
from hitloom.sources.outputs import AppendOnlyDirectory, overwrite_parquet
from hitloom.sources.scratch import cached, checkpoint_dataframe

_UUID_PATTERN = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IP_ADDRESS_PATTERN = rf"\A(?:{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}|(?:[0-9a-fA-F]*+:){{2}}[0-9a-fA-F:]*+)\z"


def backfill_valid_batches(
    envelopes: DataFrame,
    output_path: str,
    wire_format: str = "avro",
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Load only the arrival-time batches in which every message is valid.

    The first pass validates all messages and the second reads the valid batches, so messages are
    never shuffled or cached. Any previous load is overwritten. Returns one row per batch with its
    row count in the output table and, if it failed, the partition and offset of its first invalid
    message.
    """
    batched = envelopes.withColumn(
        "batch_start", floor_to_multiple(F.unix_seconds("timestamp"), batch_seconds)
    )
    invalid_position = F.when(F.col("error").isNotNull(), F.struct(*LOG_ORDER))
    batch_stats = checkpoint_dataframe(
        decode_messages(batched, wire_format, fields=[])
        .groupBy("batch_start")
        .agg(F.count("*").alias("messages"), F.min(invalid_position).alias("bad"))
    )

    valid_batches = broadcast_if_small(
        batch_stats.filter(F.col("bad").isNull()).select("batch_start")
    )
    requests = decode_valid_messages(
        batched.join(valid_batches, "batch_start", "left_semi"),
        wire_format,
        strict=True,
    )
    loaded = overwrite_parquet(
        requests.select("batch_start", *REQUEST_COLUMNS), output_path
    )

    return batch_stats.join(
        loaded.groupBy("batch_start").count(), "batch_start", "left"
    ).select(
        "batch_start",
        "messages",
        F.when(F.col("bad").isNull(), "loaded").otherwise("failed").alias("status"),
        F.coalesce("count", F.lit(0)).alias("rows_loaded"),
        F.col("bad.msg_partition").alias("bad_partition"),
        F.col("bad.msg_offset").alias("bad_offset"),
    )


def recover_misrouted(quarantined: DataFrame, output_path: str) -> AppendOnlyDirectory:
    """Load quarantined messages that are valid requests in the other wire format.

    These come from producers writing to the wrong topic. Previously recovered messages are
    skipped, so the job can be rerun on the whole quarantine table as it grows.
    """
    join_keys = ["msg_topic", "msg_partition", "msg_offset"]
    schema = (
        "msg_topic string, msg_partition int, msg_offset bigint, wire_format string"
    )
    table = AppendOnlyDirectory(
        quarantined.sparkSession, output_path, f"{schema}, {REQUEST_SCHEMA}"
    )
    decoded = decode_any_format(quarantined.select(*ENVELOPE_COLUMNS))
    recovered = decoded.filter(F.col("wire_format").isNotNull())
    if table.exists():
        recovered = recovered.join(table.read(), join_keys, "left_anti")
    table.append(recovered.select(*join_keys, "wire_format", *REQUEST_COLUMNS))
    return table


def import_csv_records(
    records: DataFrame, output_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Parse raw CSV records into a request table and quarantine malformed records unchanged.

    Both tables are overwritten and returned. Each row identifies its source record and file.
    """
    is_malformed = F.col("error").isNotNull()
    decoded = csv.decode(records, F.col("csv_text"))
    with cached(
        decoded.withColumn("csv_text", F.when(is_malformed, F.col("csv_text")))
    ) as parsed:
        imported = overwrite_parquet(
            parsed.filter(~is_malformed).drop("csv_text", "error"), output_path
        )
        return imported, overwrite_parquet(
            parsed.filter(is_malformed).drop(*REQUEST_COLUMNS), quarantine_path
        )


def validity_rules() -> dict[str, Column]:
    """Return a mapping from each validated field to a predicate that is true for valid values."""
    origin = F.col("origin")
    return {
        "uuid": F.col("uuid").rlike(_UUID_PATTERN),
        "origin": origin.startswith("http://") | origin.startswith("https://"),
        "ip": F.col("ip").rlike(_IP_ADDRESS_PATTERN),
        "timestamp": F.col("timestamp").between(*TIMESTAMP_RANGE),
        "latitude": F.col("latitude").between(*LATITUDE_RANGE),
        "longitude": F.col("longitude").between(*LONGITUDE_RANGE),
        "price": F.col("price") >= 0,
    }


def split_by_validity(
    requests: DataFrame, output_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid requests to one table and invalid ones, with their failed ``rules``, to another.

    Both tables are overwritten and returned. There is no shuffle, and duplicates are preserved. The
    input is scanned twice, which is cheaper than caching it.
    """
    rules = validity_rules()
    is_valid = reduce(and_, rules.values())
    failed_rules = F.array(
        *(F.when(predicate, None).otherwise(name) for name, predicate in rules.items())
    )
    invalid = requests.filter(~is_valid.eqNullSafe(True))
    valid = overwrite_parquet(requests.filter(is_valid), output_path)
    return valid, overwrite_parquet(
        invalid.withColumn("rules", F.array_compact(failed_rules)), quarantine_path
    )
