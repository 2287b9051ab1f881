"""Schemas for requests, topic messages and exported records."""

REQUEST_TYPES = {
    "uuid": "string",
    "origin": "string",
    "ip": "string",
    "user_agent": "string",
    "timestamp": "bigint",
    "latitude": "double",
    "longitude": "double",
    "price": "double",
}
REQUEST_COLUMNS = tuple(REQUEST_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in REQUEST_TYPES.items() if dtype == "string")
DOUBLE_COLUMNS = tuple(
    name for name, dtype in REQUEST_TYPES.items() if dtype == "double"
)
REQUIRED_COLUMNS = tuple(name for name in REQUEST_COLUMNS if name != "user_agent")

# Maps each column to its field name in JSON and Avro.
WIRE_NAMES = {
    name: "userAgent" if name == "user_agent" else name for name in REQUEST_COLUMNS
}

# A request's timestamp is the event time in epoch seconds, from the sender's clock.
REQUEST_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in REQUEST_TYPES.items())

# The columns of Spark's Kafka source. Here, timestamp is the arrival time.
ENVELOPE_TYPES = {
    "key": "binary",
    "value": "binary",
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "timestamp": "timestamp_ltz",
    "timestamptype": "int",
}
ENVELOPE_COLUMNS = tuple(ENVELOPE_TYPES)
ENVELOPE_SCHEMA = ", ".join(
    f"`{name}` {dtype}" for name, dtype in ENVELOPE_TYPES.items()
)

CSV_RECORD_SCHEMA = "record_id bigint, file_name string, csv_text string"

# Valid ranges for request fields, inclusive. Timestamps run from 1970 to the end of 2099.
LATITUDE_RANGE = (-89, 89)
LONGITUDE_RANGE = (-179, 179)
TIMESTAMP_RANGE = (1, 4_102_444_799)
