"""Publish the Avro writer schema, which external consumers need to decode the schemaless records."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.formats import avro
from hitloom.schema import WIRE_NAMES
from hitloom.sources.files import Location


def publish_schema(spark: SparkSession, path: str) -> None:
    """Write the schema to the file at ``path``. Raise if it already contains a different schema."""
    schema_file = Location(spark, path)
    if not schema_file.exists():
        temp_file = Location(spark, f"{path}.{uuid.uuid4().hex}.unfinished")
        temp_file.create(avro.WRITER_SCHEMA)
        temp_file.move_to(schema_file)
    elif json.loads(schema_file.read_text()) != json.loads(avro.WRITER_SCHEMA):
        raise ValueError(
            f"{path} holds another schema, which its consumers may rely on"
        )


def compute_field_usage(envelopes: DataFrame, path: str) -> DataFrame:
    """Compute usage statistics over valid messages for each field of the schema at ``path``.

    ``present`` counts the messages in which the field is not null. ``encoded_bytes`` is its total
    size on the wire, including the length prefix and union branch index.
    """
    fields = json.loads(Location(envelopes.sparkSession, path).read_text())["fields"]
    column_by_wire_name = {
        wire_name: column for column, wire_name in WIRE_NAMES.items()
    }
    sizes = envelopes.select(avro.field_sizes(F.col("value")).alias("sizes"))

    def build_field_stats(position: int, field: dict):
        column = column_by_wire_name[field["name"]]
        avro_type = field["type"]
        return F.struct(
            F.lit(position).alias("position"),
            F.lit(field["name"]).alias("field"),
            F.lit(column).alias("column_name"),
            F.lit(
                "|".join(avro_type) if isinstance(avro_type, list) else avro_type
            ).alias("avro_type"),
            F.count_if(f"sizes.{column}.present").alias("present"),
            F.coalesce(F.sum(f"sizes.{column}.bytes"), F.lit(0)).alias("encoded_bytes"),
        )

    field_stats = F.array(
        *(
            build_field_stats(*indexed_field)
            for indexed_field in enumerate(fields, start=1)
        )
    )
    return sizes.agg(field_stats.alias("rows")).select(F.inline("rows"))
