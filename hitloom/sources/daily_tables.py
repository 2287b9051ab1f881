"""Parquet tables partitioned by event day."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.sources.files import Location
from hitloom.sources.outputs import DAY_PARTITION_PREFIX, write_partitioned_by_day
from hitloom.sources.tables import Table


class DailyTable(Table):
    """A table whose daily partitions can be read or overwritten independently.

    Adds the string partition column ``event_day`` to ``schema``. An append acts as a dynamic
    partition overwrite: it replaces the days present in the new data and keeps all others.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, f"{schema}, event_day string")

    def read(self) -> DataFrame:
        latest_partitions = {
            name: f"{directory}/{name}"
            for directory in self.folders()
            for name in Location(self._spark, directory).names()
            if name.startswith(DAY_PARTITION_PREFIX)
        }
        return self._scan(list(latest_partitions.values()))

    def _write(self, df: DataFrame, output_dir: str) -> None:
        write_partitioned_by_day(df, output_dir)
