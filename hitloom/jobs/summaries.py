"""Incrementally maintained tables of user agent counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.epochs import DAY, event_day, floor_to_multiple
from hitloom.operators.counts import count_by_user_agent, merge_counts
from hitloom.operators.dedupe import deduplicate_requests, first_message_per_key
from hitloom.operators.joins import prefilter_by_keys
from hitloom.operators.messages import decode_valid_messages
from hitloom.sources.daily_tables import DailyTable
from hitloom.sources.scratch import materialize
from hitloom.sources.tables import BatchLabel, Table


def agent_totals_table(spark: SparkSession, path: str) -> Table:
    """Return the table of all-time count, number of batches and latest batch start per user agent."""
    return Table(
        spark,
        path,
        "user_agent string, count bigint, batches bigint, last_batch bigint",
    )


def merge_instalment(batch_counts: DataFrame, path: str, increment_id: str) -> None:
    """Merge per-batch user agent counts into the totals. Idempotent per ``increment_id``."""
    totals = agent_totals_table(batch_counts.sparkSession, path)
    increment = batch_counts.select(
        "user_agent",
        "count",
        F.lit(1).alias("batches"),
        F.col("batch_start").alias("last_batch"),
    )
    merged = (
        (increment.unionByName(totals.read()) if totals.exists() else increment)
        .groupBy("user_agent")
        .agg(
            F.sum("count").alias("count"),
            F.sum("batches").alias("batches"),
            F.max("last_batch").alias("last_batch"),
        )
    )
    totals.replace(merged, BatchLabel(increment_id))


class DailyAgentCounts:
    """Distinct request counts per event day and user agent, partitioned by day.

    ``added`` is the part of ``count`` ingested from topics. Those requests are recorded in a ledger,
    and the counts table tracks how many ledger writes it has applied. A refresh appends to the ledger
    and then applies the pending writes, so it is idempotent even after a failure between the two steps.
    """

    def __init__(self, spark: SparkSession, path: str):
        key_schema = "day_start bigint, user_agent string"
        self._counts = DailyTable(
            spark, f"{path}/counts", f"{key_schema}, count bigint, added bigint"
        )
        self._ledger = Table(spark, f"{path}/ledger", f"uuid string, {key_schema}")

    def read(self) -> DataFrame:
        return self._counts.read().drop("event_day")

    def start(self, requests: DataFrame) -> None:
        """Initialize the counts from the stored ``requests``. Subsequent calls are no-ops."""
        deduplicated = deduplicate_requests(requests, _day_start(), "user_agent")
        counts = count_by_user_agent(deduplicated, "day_start")
        self._counts.append(
            _with_added(counts, F.lit(0).cast("bigint")), BatchLabel("start")
        )

    def refresh(
        self, requests: DataFrame, envelopes: DataFrame, wire_format: str
    ) -> list[str]:
        """Add a topic's requests that are not yet stored or counted, and return the rewritten days.

        Each is counted under the day and user agent of its first valid message, however late it arrives.
        """
        messages = decode_valid_messages(
            envelopes, wire_format, ["uuid", "user_agent", "timestamp"]
        )
        with_day = messages.select("*", _day_start())
        first_messages = materialize(
            first_message_per_key(with_day, ["uuid"], ["day_start", "user_agent"])
        )
        existing_uuids = requests.select("uuid")
        if self._ledger.exists():
            existing_uuids = existing_uuids.unionByName(
                self._ledger.read().select("uuid")
            )
        existing_uuids = prefilter_by_keys(
            existing_uuids, first_messages, "uuid"
        ).distinct()
        self._ledger.append(first_messages.join(existing_uuids, "uuid", "left_anti"))
        return self._catch_up()

    def _catch_up(self) -> list[str]:
        pending = self._ledger.read_writes(self._counts.note().get("ledger_writes", 0))
        increments = _with_added(
            count_by_user_agent(pending, "day_start"), F.col("count")
        )
        # Safe to collect: at most one row per date up to 2099, plus one for out-of-range timestamps.
        days = sorted(
            day for (day,) in increments.select("event_day").distinct().collect()
        )
        if days:
            partial_counts = (
                self._counts.read()
                .filter(F.col("event_day").isin(days))
                .unionByName(increments)
            )
            totals = merge_counts(
                partial_counts, "event_day", "day_start", amounts=["count", "added"]
            )
            self._counts.append(
                totals, note={"ledger_writes": len(self._ledger.folders())}
            )
        return days


def _day_start() -> Column:
    return floor_to_multiple("timestamp", DAY).alias("day_start")


def _with_added(counts: DataFrame, added: Column) -> DataFrame:
    return counts.withColumns(
        {"added": added, "event_day": event_day(F.col("day_start"))}
    )
