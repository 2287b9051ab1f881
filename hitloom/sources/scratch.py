"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hitloom.session import default_settings, is_local
from hitloom.sources.datasets import write_parquet
from hitloom.sources.files import Location

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CACHE_COMPRESSION_KEY = "spark.sql.inMemoryColumnarStorage.compressed"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    _get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in scratch storage.

    Unlike a checkpoint, it supports column pruning and gives the planner accurate size statistics.
    Use it for large results that are read several times and for inputs to repeated joins.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporary_tables() -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    table_dirs = []

    def materialize_temporary(rows: DataFrame) -> DataFrame:
        table_dirs.append(
            Location(rows.sparkSession, new_scratch_path(rows.sparkSession, "rows"))
        )
        return write_parquet(rows, table_dirs[-1].path)

    try:
        yield materialize_temporary
    finally:
        for table_dir in table_dirs:
            table_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    # The cache is read back within seconds, so compression would cost more than it saves.
    with default_settings(rows.sparkSession, {_CACHE_COMPRESSION_KEY: "false"}):
        rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="hitloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
