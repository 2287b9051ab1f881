"""Rankings of user agents by request count, overall and over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import HOUR, floor_to_multiple
from hitloom.operators.counts import leaderboard_order, count_by_user_agent
from hitloom.operators.history import top_agents_per_step
from hitloom.operators.joins import broadcast_if_small
from hitloom.operators.messages import arrival_seconds, decode_any_format
from hitloom.operators.ranking import with_row_number, top_n_per_group, with_rank
from hitloom.sources.scratch import checkpoint_dataframe


def leaderboard(requests: DataFrame) -> DataFrame:
    """Return each raw user agent with its ``count`` and ``position``, in leaderboard order."""
    return with_row_number(
        count_by_user_agent(requests), leaderboard_order(), "position"
    )


def top_agents_per_hour(requests: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top non-null user agents per event hour, with their share of its total traffic."""
    hour = floor_to_multiple("timestamp", HOUR).alias("hour_start")
    counts = count_by_user_agent(requests.filter(F.col("user_agent").isNotNull()), hour)
    hourly_totals = requests.groupBy(hour).agg(F.count("*").alias("traffic"))
    top_agents = top_n_per_group(
        counts, ["hour_start"], leaderboard_order(), top_n
    ).join(hourly_totals, "hour_start")
    share = (F.col("count") / F.col("traffic")).alias("share")
    return top_agents.select("hour_start", "position", "user_agent", "count", share)


def leaderboard_across_topics(
    preferred_log: DataFrame, other_log: DataFrame
) -> DataFrame:
    """Rank user agents across two topic logs in any wire format, deduplicating by uuid.

    Each request is attributed to the user agent of its latest message. Ties on arrival time are
    broken in favour of ``preferred_log``.
    """
    logs = preferred_log.withColumn("preferred", F.lit(True)).unionByName(
        other_log.withColumn("preferred", F.lit(False))
    )
    messages = decode_any_format(logs, ["uuid", "user_agent"])
    recency = F.struct("msg_timestamp", "preferred", "msg_partition", "msg_offset")
    requests = (
        messages.filter(F.col("wire_format").isNotNull())
        .groupBy("uuid")
        .agg(F.max_by("user_agent", recency).alias("user_agent"))
    )
    return with_rank(count_by_user_agent(requests)).drop("share")


def leaderboard_history(messages: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top user agents by cumulative count for each arrival hour in decoded ``messages``."""
    hour = floor_to_multiple(arrival_seconds(), HOUR).alias("hour_start")
    hourly_counts = checkpoint_dataframe(count_by_user_agent(messages, hour))
    hours = with_row_number(
        hourly_counts.select("hour_start").distinct(), ["hour_start"], "step"
    )

    agent_window = Window.partitionBy("user_agent").orderBy("step")
    cumulative_counts = hourly_counts.join(
        broadcast_if_small(hours), "hour_start"
    ).select("user_agent", "step", F.sum("count").over(agent_window).alias("count"))
    top_agents = top_agents_per_step(cumulative_counts, hours.count(), top_n)

    in_previous_step = F.lag("step").over(agent_window) == F.col("step") - 1
    history = top_agents.withColumn(
        "previous_position",
        F.when(in_previous_step, F.lag("position").over(agent_window)),
    )
    return history.join(hours, "step").select(
        "hour_start", "position", "user_agent", "count", "previous_position"
    )
