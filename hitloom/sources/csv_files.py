"""Read and write requests as headerless CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.formats import csv
from hitloom.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from hitloom.sources.outputs import overwrite_files

# Multiline CSV files are not splittable, so cap each one at about 150 MB.
_RECORDS_PER_FILE = 1_000_000


def export_csv(requests: DataFrame, path: str) -> None:
    """Write one record per request to ``<path>/part-*.csv``, overwriting any previous export."""

    def write_files(output_dir: str) -> None:
        # With a CRLF line separator, Spark's CSV writer also converts every LF inside a field to
        # CRLF. The text writer preserves them.
        writer = requests.select(csv.encode()).write.option(
            "maxRecordsPerFile", _RECORDS_PER_FILE
        )
        writer.text(output_dir, lineSep=csv.RECORD_END)

    overwrite_files(requests.sparkSession, path, write_files, ".csv")


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read requests from a CSV export directory. A malformed record fails the job."""
    reader = spark.read.schema(REQUEST_SCHEMA).options(**csv.PARSER_OPTIONS)
    parsed = reader.csv(path, multiLine=True, mode="FAILFAST")
    return parsed.select(
        *(
            csv.restore_empty_string(name, F.col(name)).alias(name)
            for name in REQUEST_COLUMNS
        )
    )
