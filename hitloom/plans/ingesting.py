"""Plans that ingest topics and CSV exports and maintain the stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy, quarantine_table
from hitloom.jobs import archive, load, upsert, versions
from hitloom.jobs.warehouse import Warehouse
from hitloom.plans.shared_sql import (
    AVRO_LOG,
    AVRO_REQUESTS,
    CSV_REQUESTS,
    EARLIEST_FIRST,
    FIELDS,
    JSON_LOG,
    JSON_REQUESTS,
    LATEST_FIRST,
    floor_to_sql,
    json_requests_sql,
)
from hitloom.plans.wiring import RunPaths, to_hex, position
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.datasets import read_table, stream_table
from hitloom.sources.topics import FileTopic
from hitloom.streaming.first_seen import start_dedupe, unique_requests
from hitloom.streaming.landing import landed_requests, start_bridge, start_ingest


def ingest_avro_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the Avro topic as a stream and return all messages, valid or quarantined."""
    return _ingest_topic(spark, data_dir, "avro")


INGEST_AVRO_TOPIC_SQL = f"""
SELECT msg_partition, msg_offset, uuid IS NOT NULL AS valid, {FIELDS}
FROM {AVRO_LOG} LEFT JOIN {AVRO_REQUESTS} USING (msg_partition, msg_offset)
"""


def ingest_json_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON topic as a stream and return all messages, valid or quarantined."""
    return _ingest_topic(spark, data_dir, "json")


INGEST_JSON_TOPIC_SQL = f"""
SELECT msg_partition, msg_offset, uuid IS NOT NULL AS valid, {FIELDS}
FROM {JSON_LOG} LEFT JOIN {JSON_REQUESTS} USING (msg_partition, msg_offset)
"""


def ingest_avro_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the Avro topic by arrival batch, rejecting any batch with an invalid message."""
    return load.backfill_valid_batches(
        read_table(spark, data_dir, "avro_topic"),
        RunPaths(spark, "backfill").output,
        "avro",
    )


INGEST_AVRO_STRICT_SQL = f"""
SELECT {floor_to_sql("log.arrival", 300)} AS batch_start, count(*) AS messages,
       if(count(uuid) = count(*), 'loaded', 'failed') AS status,
       if(count(uuid) = count(*), count(*), 0) AS rows_loaded,
       first(msg_partition ORDER BY log.micros, msg_partition, msg_offset)
           FILTER (uuid IS NULL) AS bad_partition,
       first(msg_offset ORDER BY log.micros, msg_partition, msg_offset)
           FILTER (uuid IS NULL) AS bad_offset
FROM {AVRO_LOG} AS log LEFT JOIN {AVRO_REQUESTS} USING (msg_partition, msg_offset)
GROUP BY batch_start
"""


def recover_misrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the Avro topic's invalid messages and recover those that are JSON requests."""
    paths = RunPaths(spark, "recover")
    IngestPolicy("avro", paths.quarantine).set_aside(
        read_table(spark, data_dir, "avro_topic")
    )
    return load.recover_misrouted(
        quarantine_table(spark, paths.quarantine).read(), paths.output
    ).read()


RECOVER_MISROUTED_REQUESTS_SQL = f"""
SELECT msg_topic, msg_partition, msg_offset, 'json' AS wire_format, {FIELDS}
FROM {json_requests_sql(AVRO_LOG)} ANTI JOIN {AVRO_REQUESTS} USING (msg_partition, msg_offset)
JOIN (SELECT topic AS msg_topic, partition AS msg_partition, "offset" AS msg_offset FROM avro_topic)
    USING (msg_partition, msg_offset)
"""


def import_salted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV records into a table and return all records, imported or quarantined."""
    paths = RunPaths(spark, "import")
    records = read_table(spark, data_dir, "salted_csv")
    imported, rejected = load.import_csv_records(
        records, paths.output, paths.quarantine
    )
    return _union_with_rejects(imported, rejected.select("record_id", "file_name"))


IMPORT_SALTED_CSV_SQL = f"""
SELECT record_id, file_name, uuid IS NOT NULL AS valid, {FIELDS}
FROM salted_csv LEFT JOIN {CSV_REQUESTS} USING (record_id)
"""


def bridge_json_to_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the JSON stream to the Avro topic that consumers expect and return its messages."""
    paths = RunPaths(spark, "bridge")
    topic = FileTopic(f"{paths.folder}/requests-avro")
    stream = stream_table(spark, data_dir, "json_topic")
    start_bridge(
        stream, IngestPolicy("json", paths.quarantine), topic, paths.schedule, "avro"
    ).wait()
    key = F.col("key").cast("string").alias("msg_key")
    return topic.read(spark).select(*position(), key, to_hex("value"))


def dedupe_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the JSON stream by uuid, keeping the first valid message for each request."""
    paths = RunPaths(spark, "dedupe")
    stream = stream_table(spark, data_dir, "json_topic")
    start_dedupe(stream, IngestPolicy("json"), paths.output, paths.schedule).wait()
    return unique_requests(spark, paths.output).read().drop("msg_timestamp")


DEDUPE_REQUESTS_STREAM_SQL = f"""
SELECT {FIELDS}, msg_partition, msg_offset FROM {JSON_REQUESTS}
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {EARLIEST_FIRST}) = 1
"""


def upsert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the Avro topic into the stored requests and return each row with its outcome."""
    paths = RunPaths(spark, "upsert")
    upsert.init_request_table(read_table(spark, data_dir, "requests"), paths.output)
    log = read_table(spark, data_dir, "avro_topic")
    return upsert.upsert_messages(
        log, IngestPolicy("avro", paths.quarantine), paths.output
    )


UPSERT_REQUESTS_SQL = f"""
WITH stored AS (SELECT DISTINCT {FIELDS} FROM requests),
     latest AS (SELECT {FIELDS} FROM {AVRO_REQUESTS}
                QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {LATEST_FIRST}) = 1)
SELECT latest.*, CASE WHEN stored.uuid IS NULL THEN 'inserted'
                      WHEN stored IS DISTINCT FROM latest THEN 'updated'
                      ELSE 'unchanged' END AS outcome
FROM latest LEFT JOIN stored ON stored.uuid = latest.uuid
UNION ALL SELECT *, 'unchanged' FROM stored ANTI JOIN latest USING (uuid)
"""


def request_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history from the Avro topic's updates and tombstones."""
    log = read_table(spark, data_dir, "avro_topic")
    return versions.write_history(log, "avro", RunPaths(spark, "history").output)


REQUEST_CHANGE_HISTORY_SQL = f"""
WITH events AS (
         SELECT {FIELDS}, {EARLIEST_FIRST}, struct_pack({FIELDS}) AS content FROM {AVRO_REQUESTS}
         UNION ALL BY NAME
         SELECT try(decode(key)) AS uuid, {EARLIEST_FIRST} FROM {AVRO_LOG} WHERE value IS NULL),
     changes AS (FROM events QUALIFY content IS DISTINCT FROM
                     lag(content) OVER (PARTITION BY uuid ORDER BY {EARLIEST_FIRST}))
SELECT {FIELDS}, count(content) OVER history AS version, micros AS valid_from,
       lead(micros) OVER history AS valid_to,
       lead(if(content IS NULL, 'deletion', 'correction')) OVER history AS ended_by
FROM changes WINDOW history AS (PARTITION BY uuid ORDER BY {EARLIEST_FIRST})
QUALIFY content IS NOT NULL
"""


def load_request_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored requests into a star schema, then incrementally load the JSON topic."""
    paths = RunPaths(spark, "warehouse")
    warehouse = Warehouse(spark, paths.output)
    policy = IngestPolicy("json", paths.quarantine)
    warehouse.load_requests(read_table(spark, data_dir, "requests"), load_no=1)
    warehouse.load_messages(
        read_table(spark, data_dir, "json_topic"), policy, load_no=2
    )
    return warehouse.read()


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stored requests into valid and rejected rows and list the rule violations."""
    paths = RunPaths(spark, "validate")
    requests = read_table(spark, data_dir, "requests")
    _, rejected = load.split_by_validity(requests, paths.output, paths.quarantine)
    violations = rejected.select("uuid", F.explode("rules").alias("rule"))
    return violations.groupBy("uuid", "rule").agg(F.count("*").alias("copies"))


VALIDATE_REQUESTS_SQL = r"""
SELECT uuid, rule, count(*) AS copies
FROM requests, unnest([
    if(regexp_full_match(uuid, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'), NULL, 'uuid'),
    if(regexp_matches(origin, '^https?://'), NULL, 'origin'),
    if(regexp_full_match(ip, '\d{1,3}(\.\d{1,3}){3}')
           AND list_max(try_cast(string_split(ip, '.') AS INT[])) <= 255
       OR regexp_full_match(ip, '[0-9a-fA-F:]*') AND ip LIKE '%:%:%', NULL, 'ip'),
    if(timestamp BETWEEN 1 AND 4102444799, NULL, 'timestamp'),
    if(abs(latitude) <= 89, NULL, 'latitude'),
    if(abs(longitude) <= 179, NULL, 'longitude'),
    if(price >= 0, NULL, 'price')]) AS rules(rule)
WHERE rule IS NOT NULL GROUP BY ALL
"""


def archive_requests_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored requests, archive them by event day, and return the manifest."""
    requests = read_table(spark, data_dir, "requests")
    return archive.archive_requests(requests, RunPaths(spark, "archive").output)


ARCHIVE_REQUESTS_BY_DAY_SQL = """
SELECT CASE WHEN timestamp BETWEEN 1 AND 4102444799
            THEN (DATE '1970-01-01' + (timestamp // 86400)::INT)::VARCHAR
            ELSE 'undated' END AS event_day,
       count(*) AS rows_in, count(DISTINCT uuid) AS rows_written,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM requests GROUP BY ALL
"""


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the JSON topic's log to the latest message per key, dropping tombstoned keys."""
    log = read_table(spark, data_dir, "json_topic")
    compacted = archive.compact_log(log, RunPaths(spark, "compact").output)
    return compacted.select(to_hex("key"), *position(), to_hex("value"), "superseded")


COMPACT_TOPIC_SQL = f"""
SELECT lower(hex(key)) AS key_hex, msg_partition, msg_offset, lower(hex(value)) AS value_hex,
       count(*) OVER (PARTITION BY key) - 1 AS superseded
FROM {JSON_LOG} WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY {LATEST_FIRST}) = 1 AND value IS NOT NULL
"""


def _ingest_topic(spark: SparkSession, data_dir: str, wire_format: str) -> DataFrame:
    paths = RunPaths(spark, "ingest")
    stream = stream_table(spark, data_dir, f"{wire_format}_topic")
    start_ingest(
        stream,
        IngestPolicy(wire_format, paths.quarantine),
        paths.output,
        paths.schedule,
    ).wait()
    rejected = quarantine_table(spark, paths.quarantine).read().select(*position())
    return _union_with_rejects(landed_requests(spark, paths.output).read(), rejected)


def _union_with_rejects(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union accepted and rejected rows; rejected rows have identifiers but null request fields."""
    valid = accepted.select(
        *rejected.columns, F.lit(True).alias("valid"), *REQUEST_COLUMNS
    )
    return valid.unionByName(
        rejected.withColumn("valid", F.lit(False)), allowMissingColumns=True
    )
