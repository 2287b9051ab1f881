"""Batch and streaming plans that count and rank user agents."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy
from hitloom.jobs import summaries
from hitloom.operators.counts import (
    counts_per_arrival_batch,
    order_by_count,
    windowed_counts,
)
from hitloom.operators.messages import LOG_ORDER, WIRE_FORMATS
from hitloom.plans.shared_sql import (
    ANY_FORMAT_REQUESTS,
    AVRO_REQUESTS,
    EARLIEST_FIRST,
    JSON_REQUESTS,
    floor_to_sql,
)
from hitloom.plans.wiring import RunPaths, read_topic_requests
from hitloom.reports import agents
from hitloom.sources.datasets import read_table, stream_table, write_parquet
from hitloom.sources.topics import FileTopic
from hitloom.streaming import counts, first_seen, leaderboards


def agent_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro topic as a stream and maintain an all-time leaderboard of raw user agents."""
    paths = RunPaths(spark, "leaderboard")
    stream = stream_table(spark, data_dir, "avro_topic")
    policy = IngestPolicy("avro", paths.quarantine)
    leaderboards.start_agent_leaderboard(
        stream, policy, paths.output, paths.schedule
    ).wait()
    return order_by_count(leaderboards.agent_board(spark, paths.output).read())


AGENT_LEADERBOARD_STREAM_SQL = f"""
SELECT user_agent, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM {AVRO_REQUESTS} GROUP BY user_agent
"""


def agent_counts_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the Avro topic as a stream and count requests per user agent in each arrival batch."""
    paths = RunPaths(spark, "batch-counts")
    stream = stream_table(spark, data_dir, "avro_topic")
    policy = IngestPolicy("avro", paths.quarantine)
    counts.start_batch_counts(stream, policy, paths.output, paths.schedule).wait()
    return counts.batch_counts(spark, paths.output).read()


AGENT_COUNTS_PER_BATCH_SQL = f"""
SELECT {floor_to_sql("arrival", 300)} AS batch_start, user_agent, count(*) AS count
FROM {AVRO_REQUESTS} GROUP BY ALL
"""


def publish_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer end to end on the requests table, once per wire format."""
    requests = read_table(spark, data_dir, "requests")

    def run_end_to_end(wire_format: str) -> DataFrame:
        paths = RunPaths(spark, "end-to-end")
        topic = FileTopic(f"{paths.folder}/requests-{wire_format}")
        leaderboard = leaderboards.publish_and_rank(
            requests, topic, wire_format, paths.output, paths.schedule.checkpoint
        )
        return leaderboard.select(F.lit(wire_format).alias("wire_format"), "*")

    return reduce(DataFrame.unionByName, map(run_end_to_end, WIRE_FORMATS))


PUBLISH_TO_LEADERBOARD_SQL = """
SELECT unnest(['avro', 'json']) AS wire_format, *
FROM (SELECT user_agent, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS rank
      FROM requests GROUP BY user_agent)
"""


def agent_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw user agents in the requests table by request count."""
    return agents.leaderboard(read_table(spark, data_dir, "requests"))


AGENT_LEADERBOARD_SQL = """
SELECT user_agent, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, user_agent NULLS FIRST) AS position
FROM requests GROUP BY user_agent ORDER BY position
"""


def merge_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Avro topic's per-batch counts, then merge them into totals in two increments."""
    paths = RunPaths(spark, "totals")
    messages = read_topic_requests(spark, data_dir, "avro", ["user_agent"])
    batch_counts = write_parquet(
        counts_per_arrival_batch(messages), f"{paths.folder}/batch-counts"
    )
    is_earlier = (
        F.col("batch_start") < batch_counts.agg(F.avg("batch_start")).first()[0]
    )
    summaries.merge_instalment(
        batch_counts.filter(is_earlier), paths.output, "earlier batches"
    )
    summaries.merge_instalment(
        batch_counts.filter(~is_earlier), paths.output, "later batches"
    )
    return summaries.agent_totals_table(spark, paths.output).read()


MERGE_BATCH_COUNTS_SQL = f"""
SELECT user_agent, sum(count)::BIGINT AS count, count(*) AS batches, max(batch_start) AS last_batch
FROM ({AGENT_COUNTS_PER_BATCH_SQL}) GROUP BY user_agent
"""


def agent_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests per user agent in 300-second event-time windows."""
    return windowed_counts(read_table(spark, data_dir, "requests"))


AGENT_COUNTS_BY_WINDOW_SQL = f"""
SELECT {floor_to_sql("timestamp", 300)} AS window_start, user_agent, count(*) AS count
FROM requests GROUP BY ALL
"""


def window_counts_late_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count user agents per event-time window on the Avro stream, tracking late data separately."""
    paths = RunPaths(spark, "window-counts")
    stream = stream_table(spark, data_dir, "avro_topic")
    late_path = f"{paths.folder}/late"
    counts.start_window_counts(
        stream, IngestPolicy("avro"), paths.output, paths.schedule, late_path
    ).wait()
    return counts.window_counts(spark, paths.output).read()


WINDOW_COUNTS_LATE_STREAM_SQL = f"""
SELECT window_start, user_agent, count(*) FILTER (arrival - 900 < window_start) AS count,
       count(*) FILTER (arrival - 900 >= window_start) AS late_count
FROM (SELECT *, {floor_to_sql("timestamp", 300)} AS window_start FROM {AVRO_REQUESTS}) GROUP BY ALL
"""


def refresh_daily_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests per day and user agent, then add new requests from the JSON topic."""
    requests = read_table(spark, data_dir, "requests")
    daily_counts = summaries.DailyAgentCounts(
        spark, RunPaths(spark, "daily-counts").output
    )
    daily_counts.start(requests)
    daily_counts.refresh(requests, read_table(spark, data_dir, "json_topic"), "json")
    return daily_counts.read()


REFRESH_DAILY_AGENT_COUNTS_SQL = f"""
SELECT {floor_to_sql("timestamp", 86400)} AS day_start, user_agent,
       count(*) AS count, count(*) FILTER (is_new) AS added
FROM (SELECT DISTINCT uuid, timestamp, user_agent, false AS is_new FROM requests
      UNION ALL
      SELECT uuid, timestamp, user_agent, true FROM {JSON_REQUESTS} ANTI JOIN requests USING (uuid)
      QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {EARLIEST_FIRST}) = 1)
GROUP BY ALL
"""


def mixed_format_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank user agents across both topics, decoding either format and deduplicating requests."""
    return agents.leaderboard_across_topics(
        read_table(spark, data_dir, "avro_topic"),
        read_table(spark, data_dir, "json_topic"),
    )


MIXED_FORMAT_LEADERBOARD_SQL = f"""
SELECT user_agent, count(*) AS count, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM (SELECT user_agent FROM {ANY_FORMAT_REQUESTS} QUALIFY row_number() OVER (
          PARTITION BY uuid ORDER BY micros DESC, source, msg_partition DESC, msg_offset DESC) = 1)
GROUP BY user_agent
"""


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the Avro topic to get the top 20 user agents after each hour, with previous ranks."""
    return agents.leaderboard_history(
        read_topic_requests(spark, data_dir, "avro", ["user_agent"])
    )


LEADERBOARD_HISTORY_SQL = f"""
WITH hourly AS (SELECT {floor_to_sql("arrival", 3600)} AS hour, user_agent, count(*) AS messages
                FROM {AVRO_REQUESTS} GROUP BY ALL),
     hours AS (SELECT hour AS hour_start, lag(hour) OVER (ORDER BY hour) AS hour_before
               FROM hourly GROUP BY hour),
     heads AS (SELECT hour_start, hour_before, user_agent, sum(messages)::BIGINT AS count,
                      row_number() OVER (PARTITION BY hour_start
                          ORDER BY sum(messages) DESC, user_agent NULLS FIRST)::INT AS position
               FROM hours JOIN hourly ON hour <= hour_start
               GROUP BY hour_start, hour_before, user_agent QUALIFY position <= 20)
SELECT now.hour_start, now.position, now.user_agent, now.count,
       earlier.position AS previous_position
FROM heads AS now LEFT JOIN heads AS earlier
  ON earlier.hour_start = now.hour_before AND earlier.user_agent IS NOT DISTINCT FROM now.user_agent
"""


def top_agents_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three non-null user agents per hour in the requests table."""
    return agents.top_agents_per_hour(read_table(spark, data_dir, "requests"))


TOP_AGENTS_PER_HOUR_SQL = f"""
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start
           ORDER BY user_agent IS NULL, count DESC, user_agent)::INT AS position,
       user_agent, count, count / sum(count) OVER (PARTITION BY hour_start) AS share
FROM (SELECT {floor_to_sql("timestamp", 3600)} AS hour_start, user_agent, count(*) AS count
      FROM requests GROUP BY ALL)
QUALIFY position <= 3 AND user_agent IS NOT NULL
"""


def new_agents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first occurrence on the Avro stream of each user agent not in ``agent_pool``."""
    paths = RunPaths(spark, "new-agents")
    stream = stream_table(spark, data_dir, "avro_topic")
    known_agents = read_table(spark, data_dir, "agent_pool")
    first_seen.start_agent_alerts(
        stream, IngestPolicy("avro"), paths.output, paths.schedule, known_agents
    ).wait()
    return first_seen.agent_alerts(spark, paths.output).read().drop(*LOG_ORDER)


NEW_AGENTS_STREAM_SQL = f"""
SELECT user_agent, arrival AS first_seen, uuid, ip
FROM {AVRO_REQUESTS} ANTI JOIN agent_pool USING (user_agent) WHERE user_agent IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_agent ORDER BY {EARLIEST_FIRST}) = 1
"""


def approx_top_agents_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user agents with at least 1% of the Avro stream, using a fixed number of counters."""
    paths = RunPaths(spark, "top-agents")
    stream = stream_table(spark, data_dir, "avro_topic")
    leaderboards.start_top_agents(
        stream, IngestPolicy("avro"), paths.output, paths.schedule
    ).wait()
    return leaderboards.read_top_agents(spark, paths.output)
