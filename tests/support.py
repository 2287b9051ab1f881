"""Helpers for building test inputs and comparing results. All requests and addresses are synthetic."""

import io
import math
import os
from collections import namedtuple
from contextlib import redirect_stdout
from itertools import count
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from hitloom.sources.datasets import TABLE_SCHEMAS
from hitloom.sources.files import Location

# 14 March 2024, 00:00:00 UTC.
MIDNIGHT = 1_710_374_400

Request = namedtuple(
    "Request",
    "uuid origin ip user_agent timestamp latitude longitude price",
    defaults=[
        "id",
        "http://shop.example/?q=1",
        "10.0.0.1",
        None,
        MIDNIGHT,
        1.5,
        -2.25,
        10.0,
    ],
)

REQUEST_ARROW_SCHEMA = pa.schema(
    zip(Request._fields, [pa.string()] * 4 + [pa.int64()] + [pa.float64()] * 3)
)
ENVELOPE_ARROW_SCHEMA = pa.schema(
    {
        "key": pa.binary(),
        "value": pa.binary(),
        "topic": pa.string(),
        "partition": pa.int32(),
        "offset": pa.int64(),
        "timestamp": pa.timestamp("us", "UTC"),
        "timestamptype": pa.int32(),
    }
)
ARROW_SCHEMAS = {
    "requests": REQUEST_ARROW_SCHEMA,
    "salted_requests": REQUEST_ARROW_SCHEMA,
    "avro_topic": ENVELOPE_ARROW_SCHEMA,
    "json_topic": ENVELOPE_ARROW_SCHEMA,
    "salted_csv": pa.schema(
        {"record_id": "int64", "file_name": "string", "csv_text": "string"}
    ),
    "agent_pool": pa.schema({"agent_id": "int64", "user_agent": "string"}),
    "search_words": pa.schema({"word_id": "int64", "word": "string"}),
}

_offset_counter = count()


def message(value, arrival=MIDNIGHT, key=None, partition=0, offset=None):
    """Build a Kafka-style message envelope. The offset auto-increments unless one is given."""
    offset = next(_offset_counter) if offset is None else offset
    return key, value, "made-up", partition, offset, round(arrival * 1_000_000), 1


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_requests_df(spark, requests):
    return spark.createDataFrame(make_arrow_table(requests, REQUEST_ARROW_SCHEMA))


def make_log_df(spark, messages):
    return spark.createDataFrame(make_arrow_table(messages, ENVELOPE_ARROW_SCHEMA))


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def deliver(source_dir, rows, schema=ENVELOPE_ARROW_SCHEMA):
    """Add a Parquet file to a streaming source directory, with a later mtime than previous files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    staging_path = source_dir / "_unfinished"
    pq.write_table(make_arrow_table(rows, schema), staging_path)
    os.utime(staging_path, (MIDNIGHT + file_index, MIDNIGHT + file_index))
    staging_path.rename(source_dir / f"{file_index}.parquet")


def write_dataset(data_dir, **tables):
    """Write a dataset as Parquet files. Tables that are not provided are written empty."""
    for name, schema in ARROW_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_stored_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    """Run a DuckDB statement against a dataset and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


class Crash(Exception):
    """A failure injected by a test."""


def fail_on_move_to(prefix):
    """Return a context manager in which moving a file to a path with the given prefix fails."""
    original_move_to = Location.move_to

    def move_or_crash(location, target):
        if target.path.startswith(prefix):
            raise Crash
        original_move_to(location, target)

    return patch.object(Location, "move_to", move_or_crash)


def fail_before_commit_marker(table_path):
    """Return a context manager that fails a table's writes between data files and commit marker."""
    return fail_on_move_to(f"{table_path}/_commits/")


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(df, expected):
    """Assert that a DataFrame has the expected rows in any order, with a tolerance for doubles."""

    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    actual = sorted(collect_tuples(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
