"""Deduplication operators. All are aggregations, so duplicates are combined before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.operators.messages import LOG_ORDER


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per request, with ``uuid`` and ``columns`` (all columns by default).

    Stored rows with the same uuid are exact duplicates, so string columns can be part of the
    grouping key, which keeps the aggregation hash-based. Doubles are excluded from the key, where
    -0.0 would be normalized to 0.0.
    """
    selected = requests.select("uuid", *columns) if columns else requests
    return selected.dropDuplicates(
        [name for name, dtype in selected.dtypes if dtype != "double"]
    )


def latest_message_per_key(
    messages: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of each key's last message in log order, and its ``messages`` count."""
    last = F.max_by(F.struct(*columns), F.struct(*LOG_ORDER)).alias("_last")
    grouped = messages.groupBy(key).agg(last, F.count("*").alias("messages"))
    return grouped.select(key, "_last.*", "messages")


def first_message_per_key(
    messages: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the first message in log order for each combination of ``keys``."""
    first = F.min_by(F.struct(*columns), F.struct(*LOG_ORDER)).alias("_first")
    return messages.groupBy(*keys).agg(first).select(*keys, "_first.*")
