"""JSON persistence for models with only a few parameters."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from hitloom.sources.files import Location


class JsonModelMixin:
    """Save and load a JSON-serializable dataclass as one file on any Spark file system."""

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).create(json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str):
        return cls(**json.loads(Location(spark, path).read_text()))
