"""All-time leaderboards for a topic.

The exact leaderboards merge each micro-batch's counts into running totals in their checkpoint
directory and emit the full result on every trigger. If key cardinality is too high for that,
``start_top_agents`` tracks only the heavy hitters.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy
from hitloom.jobs.publish import publish_requests
from hitloom.operators.counts import (
    leaderboard_order,
    count_by_user_agent,
    merge_counts,
    order_by_count,
)
from hitloom.operators.ranking import with_rank
from hitloom.operators.salting import normalize_browser
from hitloom.sources.scratch import cached
from hitloom.sources.tables import ConsoleSink, BatchLabel, Sink, Table
from hitloom.sources.topics import Topic
from hitloom.streaming.runner import StreamConfig, StreamJob, for_each_batch

CONSOLE_TOP_N = 20
TOP_AGENT_COUNTERS = 1_000


def agent_board(spark: SparkSession, path: str) -> Table:
    """Open the table holding the latest snapshot of the user agent leaderboard."""
    return Table(spark, path, "user_agent string, count bigint, rank bigint")


def start_agent_leaderboard(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str | None,
    schedule: StreamConfig,
    printed: int = CONSOLE_TOP_N,
) -> StreamJob:
    """Rank raw user agents by total valid messages. Without ``output``, print the top rows."""
    sink = (
        agent_board(envelopes.sparkSession, output) if output else ConsoleSink(printed)
    )

    def rank_agents(totals_df: DataFrame) -> DataFrame:
        return order_by_count(with_rank(totals_df).drop("share"))

    return _start_leaderboard_stream(
        envelopes, intake, sink, schedule, count_by_user_agent, rank_agents
    )


def publish_and_rank(
    requests: DataFrame, topic: Topic, wire_format: str, output: str, checkpoint: str
) -> DataFrame:
    """Publish ``requests``, consume the whole topic in strict mode, and return the leaderboard.

    Producer and consumer use the same wire format, so this is a round-trip compatibility check.
    """
    spark = requests.sparkSession
    publish_requests(requests, topic, wire_format)
    intake = IngestPolicy(wire_format, strict=True)
    start_agent_leaderboard(
        topic.stream(spark), intake, output, StreamConfig(checkpoint)
    ).wait()
    return agent_board(spark, output).read()


def browser_board(spark: SparkSession, path: str) -> Table:
    """Open the table holding the latest snapshot of the browser leaderboard."""
    return Table(spark, path, "browser string, count bigint, share double, rank bigint")


def start_browser_leaderboard(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str | None,
    schedule: StreamConfig,
    printed: int = CONSOLE_TOP_N,
) -> StreamJob:
    """Like ``start_agent_leaderboard``, but group the user agents of each recognized browser."""
    sink = (
        browser_board(envelopes.sparkSession, output)
        if output
        else ConsoleSink(printed)
    )

    def count_by_browser(requests: DataFrame) -> DataFrame:
        return count_by_user_agent(normalize_browser(requests))

    def rank_browsers(totals_df: DataFrame) -> DataFrame:
        return order_by_count(with_rank(totals_df)).withColumnRenamed(
            "user_agent", "browser"
        )

    return _start_leaderboard_stream(
        envelopes, intake, sink, schedule, count_by_browser, rank_browsers
    )


def _start_leaderboard_stream(
    envelopes: DataFrame,
    intake: IngestPolicy,
    sink: Sink,
    schedule: StreamConfig,
    count_fn: Callable[[DataFrame], DataFrame],
    rank_fn: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    totals_table = _counts(envelopes.sparkSession, f"{schedule.checkpoint}/totals")

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with intake.receive(batch_df, ["user_agent"], label) as requests:
            totals_table.replace(
                _merge_with_totals(totals_table, count_fn(requests)), label
            )
        sink.replace(rank_fn(totals_table.read()), label)

    return for_each_batch(envelopes, process_batch, schedule)


def start_top_agents(
    envelopes: DataFrame,
    intake: IngestPolicy,
    output: str,
    schedule: StreamConfig,
    counters: int = TOP_AGENT_COUNTERS,
) -> StreamJob:
    """Track the most frequent user agents in bounded space, using a fixed number of ``counters``.

    Uses the mergeable form of the Misra-Gries summary (Agarwal et al., "Mergeable summaries",
    2012). Each batch is counted exactly and merged into the summary; the largest counters are kept
    and decremented by their minimum. No user agent is undercounted by more than total / ``counters``.
    """
    summary_table = _counts(envelopes.sparkSession, output)

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> None:
        with (
            intake.receive(batch_df, ["user_agent"], label) as requests,
            cached(count_by_user_agent(requests)) as counts_df,
        ):
            total = summary_table.note().get("total", 0) + (
                counts_df.agg(F.sum("count")).first()[0] or 0
            )
            top_k_df = (
                _merge_with_totals(summary_table, counts_df)
                .orderBy(*leaderboard_order())
                .limit(counters)
            )
            global_window = Window.partitionBy()
            is_full = F.count("*").over(global_window) == counters
            decrement = F.when(is_full, F.min("count").over(global_window)).otherwise(0)
            decremented_df = top_k_df.withColumn("count", F.col("count") - decrement)
            summary_table.replace(
                decremented_df, label, {"total": total, "counters": counters}
            )

    return for_each_batch(envelopes, process_batch, schedule)


def read_top_agents(spark: SparkSession, path: str, share: float = 0.01) -> DataFrame:
    """Return user agents that may have at least ``share`` of all messages, with lower-bound counts."""
    summary_table = _counts(spark, path)
    metadata = summary_table.note()
    total = metadata.get("total", 0)
    max_undercount = total // metadata.get("counters", 1)
    return (
        summary_table.read()
        .filter((F.col("count") + max_undercount) / max(total, 1) >= share)
        .select("user_agent", F.col("count").alias("estimate"))
        .withColumn("total", F.lit(total).cast("bigint"))
    )


def _counts(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "user_agent string, count bigint")


def _merge_with_totals(totals_table: Table, counts_df: DataFrame) -> DataFrame:
    return (
        merge_counts(counts_df.union(totals_table.read()))
        if totals_table.exists()
        else counts_df
    )
