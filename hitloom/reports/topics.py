"""Topic health reports: throughput, partition skew, latency and payload quality."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import BATCH_SECONDS, HOUR, floor_to_multiple
from hitloom.operators.dedupe import latest_message_per_key
from hitloom.operators.distributions import order_statistics, percentile_position
from hitloom.operators.messages import LOG_ORDER, arrival_seconds, decode_any_format
from hitloom.operators.ranking import with_running_total
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.scratch import checkpoint_dataframe

_BATCHES_PER_HOUR = HOUR // BATCH_SECONDS
# A spike must reach the minimum message count and exceed the trailing average times the factor.
_SPIKE_MIN_MESSAGES = 10
_SPIKE_FACTOR = 3


def union_with_source(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the topic logs, adding each log's name as a ``source`` column."""
    tagged_logs = (log.withColumn("source", F.lit(name)) for name, log in logs.items())
    return reduce(DataFrame.unionByName, tagged_logs)


def throughput(logs: DataFrame, every: int = 1_000) -> DataFrame:
    """Compute each source's message rate since its first message, at each multiple of ``every``.

    Avoids numbering individual messages: a running total of per-second counts identifies the
    second in which each multiple was reached.
    """
    counts_per_second = logs.groupBy(
        "source", F.unix_seconds("timestamp").alias("second")
    ).count()
    running_totals = with_running_total(
        counts_per_second, ["source"], "second", "count"
    )
    next_milestone = floor_to_multiple(F.col("running") - F.col("count"), every) + every
    milestones = running_totals.filter(next_milestone <= F.col("running")).select(
        "source",
        F.explode(F.sequence(next_milestone, "running", F.lit(every))).alias(
            "messages"
        ),
        (F.col("second") - F.col("first_step")).alias("elapsed_seconds"),
    )
    return milestones.withColumn(
        "messages_per_second", F.try_divide("messages", "elapsed_seconds")
    )


def partition_health(logs: DataFrame) -> DataFrame:
    """Report each partition's share of its source's messages and its offset gaps.

    Offsets are aggregated into 64-bit bitmaps to avoid sorting partitions. A set bit after an unset
    bit starts a contiguous run, and the number of gaps (``holes``) is the number of runs minus one.
    """
    offset = F.col("offset")
    bit_index = F.col("offset").bitwiseAND(63)
    # A bitmap's last offset also emits a carry row, so a run can continue into the next bitmap.
    carry = F.explode(F.when(bit_index == 63, F.lit([0, 1])).otherwise(F.lit([0])))
    is_original_row = F.col("carried") == 0
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
    bitmaps = (
        logs.select("source", "partition", offset, F.length("value").alias("size"))
        .withColumn("carried", carry)
        .groupBy("source", "partition", F.shiftright(offset, 6) + F.col("carried"))
        .agg(
            F.bit_or(F.when(is_original_row, mask)).alias("bits"),
            F.max("carried").alias("carried"),
            F.sum(F.when(is_original_row, F.col("size"))).alias("size"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
        )
    )
    predecessor_bits = F.shiftleft("bits", 1).bitwiseOR(F.col("carried"))
    run_count = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(predecessor_bits)))
    partition_stats = bitmaps.groupBy("source", "partition").agg(
        F.sum(F.bit_count("bits")).alias("messages"),
        F.coalesce(F.sum("size"), F.lit(0)).alias("value_bytes"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        (F.sum(run_count) - 1).alias("holes"),
    )
    message_count = F.col("messages")
    return partition_stats.select(
        "source",
        F.col("partition").alias("msg_partition"),
        message_count,
        (message_count / F.sum(message_count).over(Window.partitionBy("source"))).alias(
            "share"
        ),
        *("value_bytes", "first_offset", "last_offset", "holes"),
        (F.col("last_offset") - F.col("first_offset") - message_count + 1).alias(
            "missing_offsets"
        ),
    )


def format_audit(logs: DataFrame) -> DataFrame:
    """Count messages, bytes and key/uuid mismatches per source, hour and payload ``kind``."""
    value = F.col("msg_value")
    wire_format = F.col("wire_format")
    payload_kind = (
        F.when(value.isNull(), "missing")
        .when(F.length(value) == 0, "empty")
        .otherwise(F.coalesce(wire_format, F.lit("unreadable")))
    )
    is_key_mismatch = wire_format.isNotNull() & ~F.col("msg_key").eqNullSafe(
        F.col("uuid").cast("binary")
    )
    hour = floor_to_multiple(arrival_seconds(), HOUR)
    return (
        decode_any_format(logs, ["uuid"])
        .groupBy("source", hour.alias("hour_start"), payload_kind.alias("kind"))
        .agg(
            F.count("*").alias("messages"),
            F.coalesce(F.sum(F.length(value)), F.lit(0)).alias("value_bytes"),
            F.count_if(is_key_mismatch).alias("key_mismatches"),
        )
    )


def decode_error_summary(decoded: DataFrame) -> DataFrame:
    """Summarize failures per ``source`` and ``error``: count, time range and first log position."""
    first_failure = F.min(F.struct(*LOG_ORDER))
    return (
        decoded.filter(F.col("error").isNotNull())
        .groupBy("source", "error")
        .agg(
            F.count("*").alias("messages"),
            F.min(arrival_seconds()).alias("first_seen"),
            F.max(arrival_seconds()).alias("last_seen"),
            first_failure["msg_partition"].alias("msg_partition"),
            first_failure["msg_offset"].alias("msg_offset"),
        )
    )


def resend_profile(messages: DataFrame) -> DataFrame:
    """Count requests by ``source`` and number of ``deliveries``.

    ``corrected`` counts requests whose content differs between deliveries. ``longest_seconds`` is
    the maximum time from first to last delivery, which is how long a consumer must retain
    deduplication state for a uuid.
    """
    content_hash = F.xxhash64(*REQUEST_COLUMNS)
    delivery_stats = messages.groupBy("source", "uuid").agg(
        F.count("*").alias("deliveries"),
        (F.min(content_hash) != F.max(content_hash)).alias("differs"),
        (F.max(arrival_seconds()) - F.min(arrival_seconds())).alias("seconds"),
    )
    return delivery_stats.groupBy("source", "deliveries").agg(
        F.count("*").alias("requests"),
        F.count_if("differs").alias("corrected"),
        F.max("seconds").alias("longest_seconds"),
    )


def reconcile(json_messages: DataFrame, avro_messages: DataFrame) -> DataFrame:
    """Compare the latest JSON message with the latest Avro message for each uuid."""
    value_columns = [name for name in REQUEST_COLUMNS if name != "uuid"]

    def get_latest_versions(messages: DataFrame, alias: str) -> DataFrame:
        latest = latest_message_per_key(messages, "uuid", value_columns)
        return latest.select("uuid", F.struct(*value_columns, "messages").alias(alias))

    joined = get_latest_versions(json_messages, "json").join(
        get_latest_versions(avro_messages, "avro"), "uuid", "full"
    )
    json, avro = F.col("json"), F.col("avro")
    differing_columns = F.concat_ws(
        ",", *(F.when(~json[c].eqNullSafe(avro[c]), c) for c in value_columns)
    )
    status = (
        F.when(avro.isNull(), "json_only")
        .when(json.isNull(), "avro_only")
        .when(differing_columns == "", "equal")
        .otherwise("different")
    )
    return joined.select(
        "uuid",
        F.coalesce(json["messages"], F.lit(0)).alias("json_messages"),
        F.coalesce(avro["messages"], F.lit(0)).alias("avro_messages"),
        status.alias("status"),
        F.when(status == "different", differing_columns).alias("differing"),
    )


def delay_profile(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the arrival delay of decoded messages, per arrival hour.

    Useful for choosing a watermark delay. Null and non-positive timestamps are excluded.
    """
    delay = (arrival_seconds() - F.col("timestamp")).alias("delay")
    hour = floor_to_multiple(arrival_seconds(), HOUR).alias("hour_start")
    delay_counts = checkpoint_dataframe(
        messages.filter(F.col("timestamp") > 0).groupBy(hour, delay).count()
    )

    def count_messages_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    summary = delay_counts.groupBy("hour_start").agg(
        F.sum("count").alias("messages"),
        count_messages_if(F.col("delay") < 0).alias("early"),
        count_messages_if(F.col("delay") > BATCH_SECONDS).alias("over_batch"),
        F.max("delay").alias("max_delay"),
    )
    positions = {
        f"p{percent}": percentile_position(percent) for percent in (50, 95, 99)
    }
    percentiles = order_statistics(
        delay_counts, ["hour_start"], "delay", positions, weight="count"
    )
    return summary.join(percentiles, "hour_start").select(
        "hour_start", "messages", "early", "over_batch", *positions, "max_delay"
    )


def detect_spikes_and_gaps(envelopes: DataFrame) -> DataFrame:
    """Classify each arrival batch, including empty ones, by its volume versus the previous hour."""
    batch_start = floor_to_multiple(F.unix_seconds("timestamp"), BATCH_SECONDS).alias(
        "batch_start"
    )
    counts = checkpoint_dataframe(envelopes.groupBy(batch_start).count())
    first_batch, last_batch = counts.agg(
        F.min("batch_start"), F.max("batch_start")
    ).first()
    first_batch, range_end = (
        (0, 0) if first_batch is None else (first_batch, last_batch + 1)
    )
    all_batches = envelopes.sparkSession.range(
        first_batch, range_end, BATCH_SECONDS
    ).toDF("batch_start")

    # Explode each batch's count into the next twelve batches to avoid an unpartitioned window.
    lead_seconds = F.explode(
        F.sequence(F.lit(0), F.lit(HOUR), F.lit(BATCH_SECONDS))
    ).alias("ahead")
    rolling_counts = (
        counts.select("*", lead_seconds)
        .groupBy((F.col("batch_start") + F.col("ahead")).alias("batch_start"))
        .agg(
            F.sum(F.when(F.col("ahead") == 0, F.col("count"))).alias("own"),
            F.sum(F.when(F.col("ahead") > 0, F.col("count"))).alias("before"),
        )
    )
    message_count = F.coalesce("own", F.lit(0))
    previous_hour = F.when(
        F.col("batch_start") >= first_batch + HOUR, F.coalesce("before", F.lit(0))
    )
    exceeds_threshold = (
        message_count * _BATCHES_PER_HOUR > previous_hour * _SPIKE_FACTOR
    )
    state = (
        F.when(previous_hour.isNull(), "warmup")
        .when((message_count == 0) & (previous_hour >= _BATCHES_PER_HOUR), "silent")
        .when((message_count >= _SPIKE_MIN_MESSAGES) & exceeds_threshold, "spike")
        .otherwise("normal")
    )
    return all_batches.join(rolling_counts, "batch_start", "left").select(
        "batch_start",
        message_count.alias("messages"),
        previous_hour.alias("previous_hour"),
        state.alias("state"),
    )
