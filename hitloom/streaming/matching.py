"""Streaming reconciliation that checks each JSON topic message also appears in the Avro topic.

Spark's stream-stream outer join emits an unmatched row only after later data advances the
watermark, so the last messages of a stream would never be reported. This job emits unmatched rows
immediately and supersedes them if a match arrives later.

Arrival history is partitioned by time. A micro-batch reads only the partitions within its join
tolerance and writes only its own messages and pairs, regardless of lateness or idle topics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.epochs import BATCH_SECONDS, HOUR, bucket_number
from hitloom.operators.joins import prefilter_by_keys, tiled_join
from hitloom.operators.messages import decode_valid_messages
from hitloom.sources.files import Location
from hitloom.sources.scratch import cached
from hitloom.sources.tables import BatchLabel, MergeOnReadTable
from hitloom.streaming.runner import StreamConfig, StreamJob, for_each_batch

_MICROS_PER_SECOND = 1_000_000
_PERIOD_MICROS = 6 * HOUR * _MICROS_PER_SECOND
_JOIN_KEYS = ["uuid", "slot"]
_JSON_POSITION_COLUMNS = ["json_partition", "json_offset"]


def open_match_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of matched pairs and JSON messages that are still unmatched."""

    def drop_superseded(df: DataFrame) -> DataFrame:
        pairs_df = df.filter(F.isnotnull("lag_micros"))
        unmatched_df = df.filter(F.isnull("lag_micros"))
        matched_positions = pairs_df.select(_JSON_POSITION_COLUMNS).distinct()
        return pairs_df.unionByName(
            unmatched_df.join(matched_positions, _JSON_POSITION_COLUMNS, "left_anti")
        )

    schema = (
        "json_partition int, json_offset bigint, avro_partition int, avro_offset bigint, "
        "uuid string, lag_micros bigint"
    )
    return MergeOnReadTable(spark, path, schema, drop_superseded)


def start_matching(
    json_envelopes: DataFrame,
    avro_envelopes: DataFrame,
    output: str,
    schedule: StreamConfig,
    tolerance_seconds: int = BATCH_SECONDS,
) -> StreamJob:
    """Match JSON and Avro messages that share a uuid and arrive within ``tolerance_seconds``."""
    match_table = open_match_table(json_envelopes.sparkSession, output)
    tolerance_micros = tolerance_seconds * _MICROS_PER_SECOND
    history_path = f"{schedule.checkpoint}/arrivals"

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with cached(batch_df):
            candidates = batch_df.withColumn("fresh", F.lit(True))
            if label.number:
                history_df = _read_earlier_arrivals(
                    history_path, batch_df, label.number, tolerance_micros
                )
                candidates = candidates.unionByName(
                    history_df.withColumn("fresh", F.lit(False))
                )
            json_df, avro_df = _assign_time_slots(candidates, tolerance_micros)
            with cached(json_df):
                match_table.append(
                    _match_messages(json_df, avro_df, tolerance_micros), label
                )

            metadata_columns = {
                "batch": F.lit(label.number).cast("long"),
                "period": _period_bucket(F.col("micros")),
            }
            batch_df.withColumns(metadata_columns).write.partitionBy("period").parquet(
                history_path, mode="append"
            )

    arrivals = _decode_arrivals(json_envelopes, "json").unionByName(
        _decode_arrivals(avro_envelopes, "avro")
    )
    return for_each_batch(arrivals, process_batch, schedule)


def _period_bucket(micros: Column) -> Column:
    return bucket_number(micros, _PERIOD_MICROS)


def _read_earlier_arrivals(
    history_path: str, batch_df: DataFrame, batch_id: int, tolerance_micros: int
) -> DataFrame:
    """Read messages from micro-batches before ``batch_id`` that could match one in ``batch_df``."""
    spark = batch_df.sparkSession
    micros = F.col("micros")
    periods = F.explode(
        F.sequence(
            _period_bucket(micros - tolerance_micros),
            _period_bucket(micros + tolerance_micros),
        )
    )
    # The collect is small: four rows per day of arrivals in the batch.
    candidate_paths = (
        f"{history_path}/period={row[0]}"
        for row in batch_df.select(periods).distinct().collect()
    )
    if not (
        existing_paths := [
            path for path in candidate_paths if Location(spark, path).exists()
        ]
    ):
        return batch_df.limit(0)
    history_df = spark.read.schema(f"{batch_df.schema.toDDL()}, batch bigint").parquet(
        *existing_paths
    )
    earlier_df = history_df.filter(F.col("batch") < batch_id).select(batch_df.columns)
    # Deduplicate, since a retried micro-batch may have written its messages twice.
    return prefilter_by_keys(earlier_df, batch_df, "uuid").distinct()


def _decode_arrivals(envelopes: DataFrame, wire_format: str) -> DataFrame:
    return decode_valid_messages(envelopes, wire_format, ["uuid"]).select(
        F.lit(wire_format).alias("side"),
        "uuid",
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.unix_micros("msg_timestamp").alias("micros"),
    )


def _assign_time_slots(
    candidates: DataFrame, tolerance_micros: int
) -> tuple[DataFrame, DataFrame]:
    """Assign JSON messages to one time ``slot`` and Avro messages to every slot within tolerance.

    Joining on uuid and slot buckets a uuid's duplicates by time, so only nearby messages are
    compared. ``has_partner`` flags the JSON messages that have a match, without generating pairs.
    """
    slot_width = 2 * tolerance_micros + 1

    def select_side(side: str) -> DataFrame:
        prefixed_columns = (
            F.col(c).alias(f"{side}_{c}")
            for c in ("partition", "offset", "micros", "fresh")
        )
        return candidates.filter(F.col("side") == side).select(
            "uuid", *prefixed_columns
        )

    json_micros = F.col("json_micros")
    range_start = F.col("avro_micros") - tolerance_micros
    range_end = F.col("avro_micros") + tolerance_micros
    first_slot = bucket_number(range_start, slot_width)
    last_slot = bucket_number(range_end, slot_width)
    json_df = select_side("json").withColumn(
        "slot", bucket_number(json_micros, slot_width)
    )
    avro_df = select_side("avro").withColumn(
        "slot", F.explode(F.sequence(first_slot, last_slot))
    )

    # An Avro message's match range covers the end of its first slot and the start of its last, so
    # two bounds describe the union of all ranges within a slot.
    coverage_df = avro_df.groupBy(_JOIN_KEYS).agg(
        F.min(F.when(F.col("slot") == first_slot, range_start)).alias("covered_from"),
        F.max(F.when(F.col("slot") == last_slot, range_end)).alias("covered_until"),
    )
    is_covered = (json_micros >= F.col("covered_from")) | (
        json_micros <= F.col("covered_until")
    )
    has_partner = is_covered.eqNullSafe(True).alias("has_partner")
    return (
        json_df.join(coverage_df, _JOIN_KEYS, "left").select(
            *json_df.columns, has_partner
        ),
        avro_df,
    )


def _match_messages(
    json_df: DataFrame, avro_df: DataFrame, tolerance_micros: int
) -> DataFrame:
    """Return pairs with a message from the current batch, plus its unmatched JSON messages."""
    lag = F.col("avro_micros") - F.col("json_micros")
    is_new_pair = lag.between(-tolerance_micros, tolerance_micros) & (
        F.col("json_fresh") | F.col("avro_fresh")
    )
    joined_df = tiled_join(json_df.filter(F.col("has_partner")), avro_df, _JOIN_KEYS)
    pairs_df = joined_df.filter(is_new_pair).select(
        *_JSON_POSITION_COLUMNS,
        "avro_partition",
        "avro_offset",
        "uuid",
        lag.alias("lag_micros"),
    )
    unmatched_df = json_df.filter(F.col("json_fresh") & ~F.col("has_partner")).select(
        *_JSON_POSITION_COLUMNS, "uuid"
    )
    return pairs_df.unionByName(unmatched_df, allowMissingColumns=True)
