"""Streaming counts per arrival batch and per event-time window.

The number of (user agent, interval) pairs is unbounded, so those counts are not held in streaming
state. Instead, each micro-batch appends partial counts to a merge-on-read table. An interval that
spans several micro-batches therefore sums correctly, however late its last message arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family
from hitloom.functions.epochs import BATCH_SECONDS, floor_to_multiple
from hitloom.intake import IngestPolicy
from hitloom.operators.counts import counts_per_arrival_batch, merge_counts
from hitloom.operators.messages import arrival_seconds
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.tables import (
    ConsoleSink,
    UpsertTable,
    BatchLabel,
    MergeOnReadTable,
)
from hitloom.streaming.landing import LANDED_COLUMNS, landed_requests
from hitloom.streaming.runner import (
    StreamConfig,
    StreamJob,
    for_each_batch,
    write_batches,
)

ALLOWED_LATENESS_SECONDS = 600
SLIDING_WINDOW_SECONDS = 900


def batch_counts(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of user agent counts per arrival batch."""
    schema = "batch_start bigint, user_agent string, count bigint"
    return MergeOnReadTable(
        spark, path, schema, lambda df: merge_counts(df, "batch_start")
    )


def start_batch_counts(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str | None,
    schedule: StreamConfig,
    seconds: int = BATCH_SECONDS,
) -> StreamJob:
    """Count raw user agents per arrival batch of ``seconds``. Without ``output``, print all rows.

    Batches are based on envelope timestamps rather than triggers, so processing a backlog produces
    the same batches as consuming the topic in real time.
    """
    sink = batch_counts(envelopes.sparkSession, output) if output else ConsoleSink()

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, ["user_agent"], label) as messages:
            sink.append(counts_per_arrival_batch(messages, seconds), label)

    return for_each_batch(envelopes, process_batch, schedule)


def window_counts(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Open the table of on-time and late counts per user agent and event-time window."""
    schema = "window_start bigint, user_agent string, count bigint, late_count bigint"
    count_columns = ["count", "late_count"]
    return MergeOnReadTable(
        spark,
        path,
        schema,
        lambda df: merge_counts(df, "window_start", amounts=count_columns),
    )


def start_window_counts(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str,
    schedule: StreamConfig,
    late_output: str,
    seconds: int = BATCH_SECONDS,
    lateness: int = ALLOWED_LATENESS_SECONDS,
) -> StreamJob:
    """Count raw user agents per event-time window and copy late requests to ``late_output``.

    A message is late if its own arrival time is at least ``lateness`` seconds past the end of its
    window. A watermark would let one producer with clock skew close every window, and would make
    the result depend on micro-batch boundaries.
    """
    counts_table = window_counts(envelopes.sparkSession, output)
    late_requests_table = landed_requests(envelopes.sparkSession, late_output)
    window_start = floor_to_multiple("timestamp", seconds)
    is_late = arrival_seconds() - seconds - lateness >= window_start

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, REQUEST_COLUMNS, label, reused=True) as messages:
            late_requests_table.append(
                messages.filter(is_late).select(*LANDED_COLUMNS), label
            )
            partial_counts = messages.groupBy(
                window_start.alias("window_start"), "user_agent"
            ).agg(
                F.count_if(~is_late).alias("count"),
                F.count_if(is_late).alias("late_count"),
            )
            counts_table.append(partial_counts, label)

    return for_each_batch(envelopes, process_batch, schedule)


def sliding_traffic(spark: SparkSession, path: str) -> UpsertTable:
    """Open the table of request counts and mean prices per sliding window and browser family."""
    schema = "window_start bigint, family string, count bigint, mean_price double"
    return UpsertTable(spark, path, schema, ["window_start", "family"])


def start_sliding_traffic(
    requests: DataFrame,
    output: str,
    schedule: StreamConfig,
    window_seconds: int = SLIDING_WINDOW_SECONDS,
    slide_seconds: int = BATCH_SECONDS,
) -> StreamJob:
    """Aggregate traffic per browser family over sliding windows.

    Each trigger writes only the updated windows. There is no watermark, so late rows are never
    dropped; this is affordable because the state holds only four rows per window.
    """
    if window_seconds % slide_seconds:
        raise ValueError("a window's length must be a multiple of its slide")
    latest_start = floor_to_multiple("timestamp", slide_seconds)
    window_starts = F.explode(
        F.array(
            *(
                latest_start - offset
                for offset in range(0, window_seconds, slide_seconds)
            )
        )
    )
    traffic_df = (
        requests.select("timestamp", browser_family(), "price")
        .withColumn("window_start", window_starts)
        .groupBy("window_start", "family")
        .agg(F.count("*").alias("count"), F.avg("price").alias("mean_price"))
    )
    table = sliding_traffic(requests.sparkSession, output)
    return write_batches(traffic_df, table, schedule, mode="update")
