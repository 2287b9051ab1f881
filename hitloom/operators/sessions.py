"""Sessionize each client's requests by inactivity gap.

A single IP address, such as a gateway, may send a third of all requests, so individual requests are
never sorted. Time is bucketed into slots as long as the gap. No session boundary can fall between
requests in the same slot, so a client's requests in each slot are first aggregated into a *span*,
in parallel. Only spans are sorted: with a 30-minute gap, at most 48 per client per day, regardless
of traffic volume.

Incorrect clocks can scatter requests over millions of slots. In that case spans are also
partitioned into *time ranges*, and a client's spans are sorted separately within each range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import bucket_number
from hitloom.operators.ranges import compute_range_boundaries, with_range_id
from hitloom.sources.scratch import materialize

SESSION_GAP_SECONDS = 1_800
SLOTS_PER_TIME_RANGE = 20_000


def aggregate_spans(
    requests: DataFrame, gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate requests into one span per ``ip`` and time slot.

    Each span has ``session_start``, ``session_end``, ``count`` and the given ``aggregates``.
    """
    spans = requests.groupBy("ip", _time_slot(gap_seconds)).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("count"),
        *aggregates,
    )
    return spans.drop("_slot")


def compute_time_boundaries(
    requests: DataFrame, gap_seconds: int, slots_per_range: int = SLOTS_PER_TIME_RANGE
) -> list[float]:
    """Return timestamps that split the non-empty slots into time ranges; empty if one suffices."""
    slots = requests.select(_time_slot(gap_seconds)).distinct()
    return [
        slot * gap_seconds
        for slot in compute_range_boundaries(
            slots, "_slot", lambda n: n // slots_per_range
        )
    ]


def merge_spans(
    spans: DataFrame, gap_seconds: int, *aggregates: Column, eras: Sequence[float] = ()
) -> DataFrame:
    """Merge spans that overlap or are less than ``gap_seconds`` apart into sessions.

    Returns the span columns, the ``aggregates`` over each session's spans, and ``session_no``,
    which numbers a client's sessions from 1. Sessions can be merged again with additional spans,
    but if ``eras`` (time range boundaries) is given, a client's spans must not overlap.
    """
    if eras:
        bucketed_spans = with_range_id(spans, "session_start", eras)
        numbered_spans = _renumber_across_time_ranges(
            materialize(
                _assign_session_numbers(bucketed_spans, gap_seconds, "ip", "range")
            ),
            gap_seconds,
        )
    else:
        numbered_spans = _assign_session_numbers(spans, gap_seconds, "ip")
    return numbered_spans.groupBy("ip", "session_no").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("count").alias("count"),
        *aggregates,
    )


def _time_slot(gap_seconds: int) -> Column:
    return bucket_number(F.col("timestamp"), gap_seconds).alias("_slot")


def _assign_session_numbers(
    spans: DataFrame, gap_seconds: int, *partition_cols: str
) -> DataFrame:
    span_window = Window.partitionBy(*partition_cols).orderBy(
        "session_start", "session_end"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    idle_seconds = F.try_subtract(
        "session_start", F.max("session_end").over(preceding_window)
    )
    flagged_spans = spans.withColumn(
        "_opens", F.when(idle_seconds < gap_seconds, 0).otherwise(1)
    )
    return flagged_spans.withColumn(
        "session_no", F.sum("_opens").over(running_window)
    ).drop("_opens")


def _renumber_across_time_ranges(
    numbered_spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Offset each time range's session numbers by the client's session count in earlier ranges.

    A session that crosses a range boundary keeps the same number.
    """
    range_stats = numbered_spans.groupBy("ip", "range").agg(
        F.min("session_start").alias("first"),
        F.max("session_end").alias("last"),
        F.max("session_no").alias("sessions"),
    )
    client_window = Window.partitionBy("ip").orderBy("range")
    is_continuation = (
        F.try_subtract("first", F.lag("last").over(client_window)) < gap_seconds
    )
    new_session_counts = range_stats.withColumn(
        "opened", F.col("sessions") - F.when(is_continuation, 1).otherwise(0)
    )
    offset = F.sum("opened").over(client_window) - F.col("sessions")
    offsets = new_session_counts.select("ip", "range", offset.alias("_before"))
    adjusted_session_no = F.col("session_no") + F.col("_before")
    return numbered_spans.join(offsets, ["ip", "range"]).withColumn(
        "session_no", adjusted_session_no
    )
