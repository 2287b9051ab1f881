"""Distribute this package so that Python workers on the executors can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from hitloom.sources.files import Location
from hitloom.sources.scratch import new_scratch_path

_ARCHIVE_NAME = "hitloom-modules.zip"


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to all current and future executors, once per application."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    # A package that is not a directory came from an archive that spark-submit already distributed.
    if not package_dir.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    archive_location = Location(
        spark, f"{new_scratch_path(spark, 'modules')}/{_ARCHIVE_NAME}"
    )
    archive_location.create(buffer.getvalue())
    sc.addPyFile(archive_location.uri())
