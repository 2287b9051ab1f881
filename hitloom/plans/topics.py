"""Plans that inspect and compare the JSON and Avro topics."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.jobs import writer_schema
from hitloom.operators.messages import WIRE_FORMATS, decode_messages
from hitloom.plans.shared_sql import (
    ANY_FORMAT_REQUESTS,
    AVRO_REQUESTS,
    BOTH_LOGS,
    FIELDS,
    JSON_LOG,
    JSON_REQUESTS,
    LATEST_FIRST,
    floor_to_sql,
)
from hitloom.plans.wiring import RunPaths, read_topic_requests
from hitloom.reports import topics
from hitloom.sources.datasets import read_table, stream_table, get_table_path
from hitloom.sources.topics import FileTopic, read_topic_text
from hitloom.streaming.matching import open_match_table, start_matching


def topic_text_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message value in the JSON topic as text."""
    return read_topic_text(spark, FileTopic(get_table_path(data_dir, "json_topic")))


def publish_avro_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Avro schema to a file and report how much space each field uses in the topic."""
    schema_path = f"{RunPaths(spark, 'schema').output}/request.avsc"
    writer_schema.publish_schema(spark, schema_path)
    return writer_schema.compute_field_usage(
        read_table(spark, data_dir, "avro_topic"), schema_path
    )


def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's cumulative message rate at every 1,000th message."""
    return topics.throughput(_read_both_logs(spark, data_dir))


TOPIC_THROUGHPUT_SQL = f"""
SELECT *, messages / nullif(elapsed_seconds, 0) AS messages_per_second
FROM (SELECT source, row_number() OVER (PARTITION BY source ORDER BY micros) AS messages,
             arrival - min(arrival) OVER (PARTITION BY source) AS elapsed_seconds FROM {BOTH_LOGS})
WHERE messages % 1000 = 0
"""


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew and offset gaps for every partition of both topics."""
    return topics.partition_health(_read_both_logs(spark, data_dir))


TOPIC_PARTITION_HEALTH_SQL = f"""
SELECT source, msg_partition, count(*) AS messages,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (step > 1) AS holes, coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets
FROM (SELECT *, msg_offset - lag(msg_offset) OVER (
                    PARTITION BY source, msg_partition ORDER BY msg_offset) AS step
      FROM {BOTH_LOGS})
GROUP BY source, msg_partition
"""


def payload_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's messages per hour by detected payload format."""
    return topics.format_audit(_read_both_logs(spark, data_dir))


PAYLOAD_FORMAT_AUDIT_SQL = f"""
SELECT source, {floor_to_sql("arrival", 3600)} AS hour_start,
       CASE WHEN value IS NULL THEN 'missing' WHEN octet_length(value) = 0 THEN 'empty'
            ELSE coalesce(format, 'unreadable') END AS kind,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(uuid) FILTER (key IS DISTINCT FROM encode(uuid)) AS key_mismatches
FROM {BOTH_LOGS}
LEFT JOIN (SELECT source, msg_partition, msg_offset, uuid, kind AS format FROM {ANY_FORMAT_REQUESTS})
    USING (source, msg_partition, msg_offset)
GROUP BY ALL
"""


def invalid_message_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each topic's invalid messages by decode error, with the first occurrence of each."""
    decoded = {
        name: decode_messages(
            read_table(spark, data_dir, f"{name}_topic"), name, fields=[]
        )
        for name in WIRE_FORMATS
    }
    return topics.decode_error_summary(topics.union_with_source(decoded))


def resend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests by delivery count, with corrections and the longest redelivery span."""
    messages = {
        name: read_topic_requests(spark, data_dir, name) for name in WIRE_FORMATS
    }
    return topics.resend_profile(topics.union_with_source(messages))


RESEND_PROFILE_SQL = f"""
SELECT source, deliveries, count(*) AS requests, count(*) FILTER (versions > 1) AS corrected,
       max(span) AS longest_seconds
FROM (SELECT source, count(*) AS deliveries, count(DISTINCT ({FIELDS})) AS versions,
             max(arrival) - min(arrival) AS span
      FROM ({JSON_REQUESTS} UNION ALL {AVRO_REQUESTS}) GROUP BY source, uuid)
GROUP BY source, deliveries
"""


def reconcile_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two topics by comparing the latest version of each request."""
    return topics.reconcile(
        read_topic_requests(spark, data_dir, "json"),
        read_topic_requests(spark, data_dir, "avro"),
    )


RECONCILE_TOPICS_SQL = f"""
WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY source, uuid) AS messages
    FROM ({JSON_REQUESTS} UNION ALL {AVRO_REQUESTS})
    QUALIFY row_number() OVER (PARTITION BY source, uuid ORDER BY {LATEST_FIRST}) = 1)
SELECT uuid, json_messages, avro_messages,
       CASE WHEN avro_messages = 0 THEN 'json_only' WHEN json_messages = 0 THEN 'avro_only'
            WHEN unequal = '' THEN 'equal' ELSE 'different' END AS status,
       if(status = 'different', unequal, NULL) AS differing
FROM (SELECT uuid, coalesce(j.messages, 0) AS json_messages,
             coalesce(a.messages, 0) AS avro_messages,
             concat_ws(',', if(j.origin <> a.origin, 'origin', NULL), if(j.ip <> a.ip, 'ip', NULL),
                       if(j.user_agent IS DISTINCT FROM a.user_agent, 'user_agent', NULL),
                       if(j.timestamp <> a.timestamp, 'timestamp', NULL),
                       if(j.latitude <> a.latitude, 'latitude', NULL),
                       if(j.longitude <> a.longitude, 'longitude', NULL),
                       if(j.price <> a.price, 'price', NULL)) AS unequal
      FROM (FROM versions WHERE source = 'json') AS j
      FULL JOIN (FROM versions WHERE source = 'avro') AS a USING (uuid))
"""


def topic_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the JSON stream to the Avro stream on uuid, within 300 seconds of arrival."""
    paths = RunPaths(spark, "matching")
    json_stream, avro_stream = (
        stream_table(spark, data_dir, name) for name in ("json_topic", "avro_topic")
    )
    start_matching(json_stream, avro_stream, paths.output, paths.schedule).wait()
    return open_match_table(spark, paths.output).read().drop("open")


TOPIC_MATCH_STREAM_SQL = f"""
SELECT j.msg_partition AS json_partition, j.msg_offset AS json_offset,
       a.msg_partition AS avro_partition, a.msg_offset AS avro_offset,
       j.uuid, a.micros - j.micros AS lag_micros
FROM {JSON_REQUESTS} AS j LEFT JOIN {AVRO_REQUESTS} AS a
  ON a.uuid = j.uuid AND abs(a.micros - j.micros) <= 300000000
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly statistics on the delay between event time and arrival in the Avro topic."""
    return topics.delay_profile(
        read_topic_requests(spark, data_dir, "avro", ["timestamp"])
    )


ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT hour_start, count(*) AS messages, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 300) AS over_batch,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99, max(delay) AS max_delay
FROM (SELECT {floor_to_sql("arrival", 3600)} AS hour_start, arrival - timestamp AS delay
      FROM {AVRO_REQUESTS} WHERE timestamp > 0)
GROUP BY hour_start
"""


def traffic_spikes_and_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON topic's messages per arrival batch and flag spikes and outages."""
    return topics.detect_spikes_and_gaps(read_table(spark, data_dir, "json_topic"))


TRAFFIC_SPIKES_AND_SILENCES_SQL = f"""
WITH log AS (SELECT {floor_to_sql("arrival", 300)} AS batch FROM {JSON_LOG})
SELECT *, CASE WHEN previous_hour IS NULL THEN 'warmup'
               WHEN messages = 0 AND previous_hour >= 12 THEN 'silent'
               WHEN messages >= 10 AND 4 * messages > previous_hour THEN 'spike'
               ELSE 'normal' END AS state
FROM (SELECT batch_start, count(batch) AS messages,
             if(count(*) OVER hour = 12, sum(count(batch)) OVER hour, NULL)::BIGINT AS previous_hour
      FROM (SELECT unnest(generate_series(min(batch), max(batch), 300)) AS batch_start FROM log)
      LEFT JOIN log ON batch = batch_start GROUP BY batch_start
      WINDOW hour AS (ORDER BY batch_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
"""


def _read_both_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = {name: read_table(spark, data_dir, f"{name}_topic") for name in WIRE_FORMATS}
    return topics.union_with_source(logs)
