"""Plans that analyze clients by IP address: profiles, sessions, request rates and linked groups."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.intake import IngestPolicy
from hitloom.models.unusual_clients import score_clients
from hitloom.operators import filling
from hitloom.plans.shared_sql import AVRO_REQUESTS, floor_to_sql
from hitloom.plans.wiring import RunPaths
from hitloom.reports import clients
from hitloom.sources.datasets import read_table, stream_table
from hitloom.streaming.sessions import session_table, start_sessions


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each client IP's activity, spending and most frequent user agent."""
    return clients.profiles(read_table(spark, data_dir, "requests"))


CLIENT_PROFILES_SQL = f"""
SELECT ip, count(*) AS count, min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       count(DISTINCT {floor_to_sql("timestamp", 86400)}) AS active_days, sum(price) AS price_sum,
       count(*) - count(user_agent) AS agentless, count(DISTINCT user_agent) AS agents,
       first(user_agent ORDER BY uses DESC, user_agent) AS usual_agent
FROM (SELECT *, count(user_agent) OVER (PARTITION BY ip, user_agent) AS uses
      FROM (SELECT DISTINCT * FROM requests))
GROUP BY ip
"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's stored requests using a 30-minute inactivity gap."""
    return clients.sessions(read_table(spark, data_dir, "requests"))


CLIENT_SESSIONS_SQL = """
SELECT ip, session_no, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS count, sum(price) AS price_sum,
       first(origin ORDER BY timestamp, uuid) AS entry_origin,
       last(origin ORDER BY timestamp, uuid) AS exit_origin
FROM (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY timestamp)::BIGINT AS session_no
      FROM (SELECT *, if(timestamp::HUGEINT - lag(timestamp) OVER (
                          PARTITION BY ip ORDER BY timestamp) < 1800, 0, 1) AS opens
            FROM (SELECT DISTINCT * FROM requests)))
GROUP BY ip, session_no
"""


def client_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain sessions from the Avro stream, allowing late requests to extend or merge them."""
    paths = RunPaths(spark, "sessions")
    stream = stream_table(spark, data_dir, "avro_topic")
    start_sessions(stream, IngestPolicy("avro"), paths.output, paths.schedule).wait()
    return session_table(spark, paths.output).read()


CLIENT_SESSIONS_STREAM_SQL = f"""
SELECT ip, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS count
FROM (SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY timestamp) AS session_no
      FROM (SELECT *, if(timestamp - lag(timestamp) OVER (
                          PARTITION BY ip ORDER BY timestamp) < 1800, 0, 1) AS opens
            FROM {AVRO_REQUESTS} WHERE timestamp BETWEEN arrival - 86400 AND arrival + 86400))
GROUP BY ip, session_no
"""


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's peak 300-second request count, to detect crawlers and set rate limits."""
    return clients.peak_rates(read_table(spark, data_dir, "requests"))


CLIENT_PEAK_RATES_SQL = """
SELECT ip, count(*) AS count, max(load) AS peak_load,
       first(timestamp ORDER BY load DESC, timestamp) AS peak_at,
       count(*) FILTER (load > 20) AS over_limit
FROM (SELECT *, count(*) OVER (PARTITION BY ip ORDER BY timestamp RANGE 299 PRECEDING) AS load
      FROM (SELECT DISTINCT * FROM requests))
GROUP BY ip
"""


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of client IPs linked by shared rare user agents."""
    return clients.linked_groups(read_table(spark, data_dir, "requests"))


LINKED_CLIENT_GROUPS_SQL = """
WITH RECURSIVE
    rare AS (SELECT * FROM (SELECT DISTINCT user_agent, ip FROM requests
                            WHERE ip <> '' AND user_agent <> '')
             QUALIFY count(*) OVER (PARTITION BY user_agent) <= 5),
    reached AS (
        SELECT ip, ip AS other FROM requests WHERE ip <> ''
        UNION
        SELECT reached.ip, onward.ip FROM reached JOIN rare ON rare.ip = other
        JOIN rare AS onward USING (user_agent))
SELECT ip, min(other) AS group_ip, count(*) AS group_size FROM reached GROUP BY ip
"""


def client_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group clients into cohorts by first-seen day and track their retention and spending."""
    return clients.retention_cohorts(read_table(spark, data_dir, "requests"))


CLIENT_RETENTION_COHORTS_SQL = """
WITH dated AS (SELECT *, timestamp // 86400 AS day, min(day) OVER (PARTITION BY ip) AS first_day
               FROM (SELECT DISTINCT * FROM requests WHERE timestamp BETWEEN 1 AND 4102444799)),
     cohorts AS (SELECT first_day, count(DISTINCT ip) AS cohort_size FROM dated GROUP BY ALL)
SELECT first_day * 86400 AS cohort_start, (day - first_day)::INT AS days_since, cohort_size,
       count(DISTINCT ip) AS active_clients, active_clients / cohort_size AS retention,
       count(*) AS count, sum(price) AS price_sum
FROM dated JOIN cohorts USING (first_day) GROUP BY first_day, day, cohort_size
"""


def fill_missing_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing user agent from the same client's nearest-in-time non-null value."""
    return filling.fill_missing_agents(read_table(spark, data_dir, "requests"))


FILL_MISSING_AGENTS_SQL = """
WITH once AS (SELECT DISTINCT uuid, ip, timestamp, user_agent FROM requests),
     stated AS (FROM once WHERE user_agent IS NOT NULL)
SELECT *, 'stated' AS status, NULL::VARCHAR AS donor_uuid FROM stated
UNION ALL
SELECT r.uuid, r.ip, r.timestamp, d.user_agent, if(d.uuid IS NULL, 'unknown', 'filled'), d.uuid
FROM (FROM once WHERE user_agent IS NULL) AS r
LEFT JOIN stated AS d ON d.ip = r.ip AND abs(d.timestamp::HUGEINT - r.timestamp) < 1800
QUALIFY row_number() OVER (
    PARTITION BY r.uuid ORDER BY abs(d.timestamp - r.timestamp), d.timestamp, d.uuid) = 1
"""


def unusual_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of normal client behaviour and score each IP for automated traffic."""
    return score_clients(
        read_table(spark, data_dir, "requests"), RunPaths(spark, "baseline").output
    )
