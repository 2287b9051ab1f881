"""Maintain a table with the latest version of each request."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.intake import IngestPolicy
from hitloom.operators.dedupe import deduplicate_requests, latest_message_per_key
from hitloom.operators.joins import prefilter_by_keys
from hitloom.schema import REQUEST_COLUMNS, REQUEST_SCHEMA
from hitloom.sources.tables import UpsertTable

_CONTENT_COLUMNS = [name for name in REQUEST_COLUMNS if name != "uuid"]


def request_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table keyed by uuid, with each row's ``change`` type and merge ID (``merged_by``)."""
    return UpsertTable(
        spark, path, f"{REQUEST_SCHEMA}, change string, merged_by string", ["uuid"]
    )


def init_request_table(requests: DataFrame, path: str) -> None:
    """Initialize the table with the deduplicated stored requests."""
    request_table(requests.sparkSession, path).replace(deduplicate_requests(requests))


def upsert_messages(
    envelopes: DataFrame, ingest_policy: IngestPolicy, path: str
) -> DataFrame:
    """Upsert a topic's requests into the table, using the latest message for each uuid.

    Only changed rows are written, in a single commit, so write cost scales with the number of
    changes and the merge is atomic and idempotent. Returns the table with this merge's ``outcome``
    for each row.
    """
    table = request_table(envelopes.sparkSession, path)
    merge_id = uuid.uuid4().hex
    change_type = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    with ingest_policy.receive(envelopes, REQUEST_COLUMNS, reused=True) as messages:
        candidates = prefilter_by_keys(table.read(), messages, "uuid")
        stored = candidates.select("uuid", F.struct(*_CONTENT_COLUMNS).alias("stored"))
        joined = latest_message_per_key(messages, "uuid", _CONTENT_COLUMNS).join(
            stored, "uuid", "left"
        )
        changed = joined.filter(
            ~F.struct(*_CONTENT_COLUMNS).eqNullSafe(F.col("stored"))
        )
        upserts = changed.select(
            *REQUEST_COLUMNS,
            change_type.alias("change"),
            F.lit(merge_id).alias("merged_by"),
        )
        table.append(upserts)
    outcome = F.when(F.col("merged_by") == merge_id, F.col("change")).otherwise(
        "unchanged"
    )
    return table.read().select(*REQUEST_COLUMNS, outcome.alias("outcome"))
