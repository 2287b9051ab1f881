"""Count requests per user agent.

Agents are grouped by exact match, and null agents form their own group. That group holds half of
all requests, but the skew is harmless because each task pre-aggregates before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.functions.epochs import BATCH_SECONDS, floor_to_multiple
from hitloom.operators.messages import arrival_seconds


def count_by_user_agent(requests: DataFrame, *within: Column | str) -> DataFrame:
    """Return the row ``count`` grouped by the ``within`` columns and the raw user agent."""
    return requests.groupBy(*within, "user_agent").count()


def counts_per_arrival_batch(
    messages: DataFrame, seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Count messages per user agent and arrival-time interval, ignoring event time."""
    return count_by_user_agent(
        messages, floor_to_multiple(arrival_seconds(), seconds).alias("batch_start")
    )


def windowed_counts(requests: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Count requests per user agent and event-time window, so replays give the same result."""
    return count_by_user_agent(
        requests, floor_to_multiple("timestamp", seconds).alias("window_start")
    )


def merge_counts(
    partial_counts: DataFrame, *within: str, amounts: Sequence[str] = ("count",)
) -> DataFrame:
    """Sum partial counts, grouped by the ``within`` columns and the user agent."""
    sums = (F.sum(name).alias(name) for name in amounts)
    return partial_counts.groupBy(*within, "user_agent").agg(*sums)


def leaderboard_order(key: str = "user_agent") -> list[Column]:
    """Return the sort order: count descending, then ``key`` by UTF-8 bytes with nulls first."""
    return [F.desc("count"), F.asc_nulls_first(key)]


def order_by_count(counts: DataFrame, key: str = "user_agent") -> DataFrame:
    """Sort counts in leaderboard order."""
    return counts.orderBy(*leaderboard_order(key))
