"""Incremental sessionization in which late-arriving requests can extend and merge sessions.

Spark's ``session_window`` emits a session only after it closes, which here takes a day, and it
shuffles all requests for an IP address to one task. This job keeps its state in the output table
instead. Each micro-batch, however late, is merged with the stored sessions for its IP addresses
and time range, and only the changed sessions are upserted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.epochs import DAY
from hitloom.intake import IngestPolicy
from hitloom.operators.joins import prefilter_by_keys
from hitloom.operators.messages import arrival_seconds
from hitloom.operators.sessions import SESSION_GAP_SECONDS, merge_spans, aggregate_spans
from hitloom.sources.scratch import cached
from hitloom.sources.tables import UpsertTable, BatchLabel
from hitloom.streaming.runner import StreamConfig, StreamJob, for_each_batch


class _SessionTable(UpsertTable):
    """Session table that hides tombstones (count 0), left by merging into an earlier session."""

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        return super().read(prefilter).filter(F.col("count") > 0)


def session_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of all sessions, keyed by IP address and session start."""
    schema = "ip string, session_start bigint, session_end bigint, count bigint"
    return _SessionTable(spark, path, schema, ["ip", "session_start"])


def start_sessions(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str,
    schedule: StreamConfig,
    pause: int = SESSION_GAP_SECONDS,
    max_clock_error: int = DAY,
) -> StreamJob:
    """Sessionize requests whose event time is within ``max_clock_error`` seconds of arrival."""
    table = session_table(envelopes.sparkSession, output)
    arrival_time = arrival_seconds()
    is_valid_time = F.col("timestamp").between(
        arrival_time - max_clock_error, arrival_time + max_clock_error
    )

    def upsert_sessions(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, ["ip", "timestamp"], label) as messages_df:
            spans_df = aggregate_spans(messages_df.filter(is_valid_time), pause)
            if not table.exists():
                table.append(merge_spans(spans_df, pause).drop("session_no"), label)
                return
            with cached(spans_df):
                table.append(
                    _compute_session_updates(
                        spans_df,
                        _read_candidate_sessions(table, spans_df, pause),
                        pause,
                    ),
                    label,
                )

    return for_each_batch(envelopes, upsert_sessions, schedule)


def _read_candidate_sessions(
    table: UpsertTable, spans_df: DataFrame, pause: int
) -> DataFrame:
    """Read sessions that may merge with ``spans_df``. Parquet statistics prune other time ranges."""
    min_start, max_end = map(
        F.lit, spans_df.agg(F.min("session_start"), F.max("session_end")).first()
    )
    # session_end never decreases, so this filter cannot drop a row but keep an older version of it.
    in_range = (F.col("session_end") > min_start - pause) & (
        F.col("session_start") < max_end + pause
    )
    return table.read(lambda df: prefilter_by_keys(df.filter(in_range), spans_df, "ip"))


def _compute_session_updates(
    spans_df: DataFrame, stored_df: DataFrame, pause: int
) -> DataFrame:
    """Return sessions containing new spans, plus tombstones (count 0) for those merged into them."""
    existing_df = stored_df.withColumn("known_start", F.col("session_start"))
    merged_df = merge_spans(
        spans_df.unionByName(existing_df, allowMissingColumns=True),
        pause,
        F.bool_or(F.isnull("known_start")).alias("changed"),
        F.collect_list("known_start").alias("known_starts"),
    )
    start_col = F.explode(F.array_union(F.array("session_start"), "known_starts"))
    count_col = F.when(
        F.col("start") == F.col("session_start"), F.col("count")
    ).otherwise(0)
    updates_df = merged_df.filter("changed").withColumn("start", start_col)
    return updates_df.select("ip", "start", "session_end", count_col).toDF(
        *spans_df.columns
    )
