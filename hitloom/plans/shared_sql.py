"""Shared SQL fragments for the plans' DuckDB reference queries.

The decoders here share no code with the Spark ones, which makes them a useful cross-check. DuckDB's
JSON reader is slightly more lenient: it accepts trailing commas and duplicate keys (first wins).
"""

FIELDS = "uuid, origin, ip, user_agent, timestamp, latitude, longitude, price"

BROWSER = r"""CASE
    WHEN regexp_matches(user_agent, '[\n\r\x{85}\x{2028}\x{2029}]') THEN NULL
    WHEN contains(user_agent, 'Opera') THEN 'Opera'
    WHEN contains(user_agent, 'Chrome') THEN 'Chrome'
    WHEN contains(user_agent, 'Firefox') THEN 'Firefox'
END"""
FAMILY = f"coalesce({BROWSER}, 'other')"

VALID_COORDINATES = "latitude BETWEEN -89 AND 89 AND longitude BETWEEN -179 AND 179"
EARLIEST_FIRST = "micros, msg_partition, msg_offset"
LATEST_FIRST = "micros DESC, msg_partition DESC, msg_offset DESC"


def floor_to_sql(seconds: str, width: int) -> str:
    """Return SQL that rounds ``seconds`` down to a multiple of ``width``."""
    return f"({seconds} - ({seconds} % {width} + {width}) % {width})"


def _topic_log_sql(source: str) -> str:
    return f"""(
        SELECT '{source}' AS source, key, value, partition AS msg_partition, "offset" AS msg_offset,
               epoch_us(timestamp) AS micros, {floor_to_sql("micros", 1_000_000)} // 1000000 AS arrival
        FROM {source}_topic)"""


AVRO_LOG = _topic_log_sql("avro")
JSON_LOG = _topic_log_sql("json")
BOTH_LOGS = f"({AVRO_LOG} UNION ALL {JSON_LOG})"


def _decode_long_sql(relation: str, condition: str = "true") -> str:
    """Return SQL that consumes a zigzag varint from the hex-encoded ``rest`` into ``number``."""
    return f"""(
        SELECT * EXCLUDE (digits, zigzag) REPLACE (
            CASE zigzag % 2 WHEN 0 THEN zigzag // 2 ELSE -(zigzag // 2) - 1 END AS number,
            CASE WHEN {condition} THEN rest[length(digits) + 1:] ELSE rest END AS rest)
        FROM (
            SELECT *, list_sum([(('0x' || digits[2 * i + 1:2 * i + 2])::INT % 128)::HUGEINT << 7 * i
                                FOR i IN range(length(digits) // 2)]) AS zigzag
            FROM (SELECT *, if({condition}, regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].'), '00')
                            AS digits
                  FROM {relation})))"""


def _decode_string_sql(relation: str, name: str, condition: str = "true") -> str:
    """Return SQL that consumes a length-prefixed string from ``rest``, nulling ``rest`` on error."""
    return f"""(
        SELECT * EXCLUDE (size, found) REPLACE (if(found IS NULL, NULL, rest[size + 1:]) AS rest),
               if({condition}, found, NULL) AS {name}
        FROM (SELECT *, if(2 * number BETWEEN 0 AND length(rest), 2 * number, NULL)::INT AS size,
                     try(decode(unhex(rest[:size]))) AS found
              FROM {_decode_long_sql(relation, condition)}))"""


def avro_requests_sql(log: str) -> str:
    """Return SQL that selects the valid Avro requests in ``log`` with their decoded fields."""
    relation = f"(SELECT *, hex(value) AS rest, NULL AS number FROM {log})"
    for name in ("uuid", "origin", "ip"):
        relation = _decode_string_sql(relation, name)
    relation = f"(SELECT *, number AS branch FROM {_decode_long_sql(relation)})"
    relation = _decode_string_sql(relation, "user_agent", "branch = 1")
    return f"""(
        WITH parsed AS MATERIALIZED {_decode_long_sql(relation)}
        SELECT source, key, value, msg_partition, msg_offset, micros, arrival,
               uuid, origin, ip, user_agent, number::BIGINT AS timestamp,
               doubles[3] AS latitude, doubles[2] AS longitude, doubles[1] AS price
        FROM (
            SELECT *, array_to_string(list_reverse(regexp_extract_all(rest, '..')), '') AS flipped,
                   [unhex(bits)::BIT::DOUBLE
                    FOR bits IN regexp_extract_all(flipped, '.{{16}}')] AS doubles
            FROM parsed WHERE branch IN (0, 1) AND length(rest) = 48 AND number IS NOT NULL))"""


def json_requests_sql(log: str) -> str:
    """Return SQL that selects the valid JSON requests in ``log`` with their decoded fields."""
    return f"""(
        WITH parsed AS MATERIALIZED (SELECT *, try(decode(value)::JSON) AS body FROM {log})
        SELECT source, key, value, msg_partition, msg_offset, micros, arrival,
               body->>'uuid' AS uuid, body->>'origin' AS origin, body->>'ip' AS ip,
               body->>'userAgent' AS user_agent,
               try_cast(body->>'timestamp' AS BIGINT) AS timestamp,
               try_cast(body->>'latitude' AS DOUBLE) AS latitude,
               try_cast(body->>'longitude' AS DOUBLE) AS longitude,
               try_cast(body->>'price' AS DOUBLE) AS price
        FROM parsed
        WHERE regexp_full_match(
            array_to_string([coalesce(kind, 'NULL') FOR kind IN json_type(body, [
                'uuid', 'origin', 'ip', 'userAgent', 'timestamp', 'latitude', 'longitude', 'price'
            ])], ' '),
            '(VARCHAR ){{3}}(VARCHAR|NULL) U?BIGINT( U?BIGINT| DOUBLE){{3}}')
          AND NOT regexp_matches(
              concat(body->>'latitude', body->>'longitude', body->>'price'), '(?i)inf|nan'))"""


AVRO_REQUESTS = avro_requests_sql(AVRO_LOG)
JSON_REQUESTS = json_requests_sql(JSON_LOG)

# Messages from both topics that decode as a request in either format; JSON takes precedence.
ANY_FORMAT_REQUESTS = f"""(
    SELECT * FROM (SELECT *, 'json' AS kind FROM {json_requests_sql(BOTH_LOGS)}
                   UNION ALL SELECT *, 'avro' FROM {avro_requests_sql(BOTH_LOGS)})
    QUALIFY kind = max(kind) OVER (PARTITION BY source, msg_partition, msg_offset))"""

CSV_REQUESTS = r"""(
    SELECT record_id, f[1] AS uuid, f[2] AS origin, f[3] AS ip, nullif(f[4], '') AS user_agent,
           try_cast(f[5] AS BIGINT) AS timestamp, try_cast(f[6] AS DOUBLE) AS latitude,
           try_cast(f[7] AS DOUBLE) AS longitude, try_cast(f[8] AS DOUBLE) AS price
    FROM (
        SELECT *, regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS raw,
               [if(field[1] = '"', replace(field[2:-2], '""', '"'), field) FOR field IN raw] AS f
        FROM salted_csv)
    WHERE length(raw) = 8 AND array_to_string(raw, ',') = csv_text
      AND regexp_full_match(array_to_string(f[5:], ','),
                            '[-+]?\d+(,[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?){3}')
      AND timestamp IS NOT NULL
      AND isfinite(latitude) AND isfinite(longitude) AND isfinite(price))"""
