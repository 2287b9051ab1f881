"""Helpers shared by several plans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.operators.messages import decode_valid_messages
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.datasets import read_table
from hitloom.sources.scratch import new_scratch_path
from hitloom.streaming.runner import StreamConfig


class RunPaths:
    """Output, quarantine and checkpoint locations for one plan run, in a new scratch directory."""

    def __init__(self, spark: SparkSession, name: str):
        self.folder = new_scratch_path(spark, name)
        self.output = f"{self.folder}/output"
        self.quarantine = f"{self.folder}/quarantine"
        self.schedule = StreamConfig(f"{self.folder}/checkpoint")


def read_topic_requests(
    spark: SparkSession,
    data_dir: str,
    wire_format: str,
    fields: Sequence[str] = REQUEST_COLUMNS,
) -> DataFrame:
    """Read and decode the valid messages in the dataset's ``wire_format`` topic."""
    return decode_valid_messages(
        read_table(spark, data_dir, f"{wire_format}_topic"), wire_format, fields
    )


def to_hex(column: str) -> Column:
    """Encode a binary column as a lowercase hex string aliased to ``<column>_hex``."""
    return F.lower(F.hex(column)).alias(f"{column}_hex")


def position() -> list[Column]:
    """Return a message's partition and offset as ``msg_partition`` and ``msg_offset``."""
    return [
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
    ]
