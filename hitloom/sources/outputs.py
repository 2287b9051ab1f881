"""Batch job outputs: plain directories that any tool can read and a rerun overwrites or appends to.

New files are written to a hidden staging directory and moved into place once complete, so a job
that fails during computation leaves the previous output intact. Overwritten files are archived in
``_replaced``, which readers skip. ``_SUCCESS`` is absent while files are being moved.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.sources.files import Location

Writer = Callable[[str], None]

DAY_PARTITION_PREFIX = "event_day="

_SUCCESS_MARKER = "_SUCCESS"
_DAY_SALT_BUCKETS = 16


def overwrite_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return a DataFrame that reads the written files."""
    overwrite_files(df.sparkSession, path, df.write.parquet, ".parquet")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_files(
    spark: SparkSession, path: str, writer: Writer, suffix: str
) -> None:
    """Replace the ``part-*<suffix>`` files with those ``writer`` writes to a staging directory."""
    existing_files = _list_existing_outputs(Location(spark, path), "part-", suffix)
    staging_dir = _write_to_staging(spark, path, writer)
    part_files = (name for name in staging_dir.names() if name != _SUCCESS_MARKER)
    target_names = {name: name.rsplit(".", 1)[0] + suffix for name in part_files}
    _commit_staged_files(
        Location(spark, path), existing_files, staging_dir, target_names
    )


def overwrite_day_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the ``event_day`` partitions present in ``df`` and return their rows."""
    spark = df.sparkSession
    existing_partitions = _list_existing_outputs(
        Location(spark, path), DAY_PARTITION_PREFIX, ""
    )
    staging_dir = _write_to_staging(
        spark, path, lambda staging_path: write_partitioned_by_day(df, staging_path)
    )
    new_partitions = {
        name: name for name in staging_dir.names() if name != _SUCCESS_MARKER
    }
    _commit_staged_files(
        Location(spark, path),
        [name for name in existing_partitions if name in new_partitions],
        staging_dir,
        new_partitions,
    )
    partition_filter = F.col("event_day").isin(
        [name.removeprefix(DAY_PARTITION_PREFIX) for name in new_partitions]
    )
    return spark.read.schema(df.schema).parquet(path).filter(partition_filter)


def write_partitioned_by_day(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as Parquet, partitioned by ``event_day``."""
    # Salting spreads each day across several tasks, and rebalancing splits large days further.
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_DAY_SALT_BUCKETS))
    )
    rebalanced_df = salted_df.hint("rebalance", "event_day", "_salt").drop("_salt")
    rebalanced_df.write.partitionBy("event_day").parquet(path)


class AppendOnlyDirectory:
    """An append-only directory of Parquet files that supports one writer at a time.

    Appends are not atomic: an interrupted one may be partial, so jobs should add only missing rows.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema

    def exists(self) -> bool:
        return self._folder.exists()

    def read(self) -> DataFrame:
        return self._scan([self._folder.path] if self.exists() else [])

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return a DataFrame that reads only the new files."""
        _list_existing_outputs(self._folder, "part-", ".parquet")
        staging_dir = _write_to_staging(
            self._spark, self._folder.path, df.write.parquet
        )
        part_files = [name for name in staging_dir.names() if name != _SUCCESS_MARKER]
        for name in part_files:
            (staging_dir / name).move_to(self._folder / name)
        staging_dir.remove()
        return self._scan([f"{self._folder.path}/{name}" for name in part_files])

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)


def _list_existing_outputs(output_dir: Location, prefix: str, suffix: str) -> list[str]:
    """List the outputs of previous runs. Raise ``ValueError`` on any other non-hidden entry."""
    names = [name for name in output_dir.names() if not name.startswith(("_", "."))]
    for name in names:
        if not (name.startswith(prefix) and name.endswith(suffix)):
            raise ValueError(
                f"{output_dir.path} holds {name}, which is no part of such an output"
            )
    return names


def _write_to_staging(spark: SparkSession, path: str, writer: Writer) -> Location:
    staging_dir = Location(spark, f"{path}/_incoming-{uuid.uuid4().hex}")
    try:
        writer(staging_dir.path)
    except Exception:
        staging_dir.remove()
        raise
    return staging_dir


def _commit_staged_files(
    output_dir: Location,
    names_to_archive: list[str],
    staging_dir: Location,
    target_names: dict[str, str],
) -> None:
    archive_dir = output_dir / "_replaced" / f"{(output_dir / '_replaced').count():06d}"
    for name in [_SUCCESS_MARKER] * (
        output_dir / _SUCCESS_MARKER
    ).exists() + names_to_archive:
        (output_dir / name).move_to(archive_dir / name)
    for name, target_name in target_names.items():
        (staging_dir / name).move_to(output_dir / target_name)
    (output_dir / _SUCCESS_MARKER).create()
    staging_dir.remove()
