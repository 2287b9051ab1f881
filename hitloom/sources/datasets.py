"""Parquet inputs, read with explicit schemas.

A *dataset* is a directory containing some of the tables below. Each is stored as
``<name>.parquet``, which may be a single file or a directory of files.
"""

from pyspark.sql import DataFrame, SparkSession

from hitloom.schema import CSV_RECORD_SCHEMA, ENVELOPE_SCHEMA, REQUEST_SCHEMA
from hitloom.sources.files import Location

TABLE_SCHEMAS = {
    "requests": REQUEST_SCHEMA,
    "salted_requests": REQUEST_SCHEMA,
    "avro_topic": ENVELOPE_SCHEMA,
    "json_topic": ENVELOPE_SCHEMA,
    "salted_csv": CSV_RECORD_SCHEMA,
    "agent_pool": "agent_id bigint, user_agent string",
    "search_words": "word_id bigint, word string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a streaming DataFrame."""
    return stream_parquet(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def read_with_schema_check(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet data, raising on missing columns that Spark would silently fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    actual_columns = {name.lower() for name in spark.read.parquet(path).columns}
    if missing_columns := [name for name in df.columns if name not in actual_columns]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return df


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory as they arrive, oldest first, or a single file."""
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so use a glob matching only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
