"""Topic message ingestion and handling of invalid messages."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.operators.messages import (
    decode_messages,
    decode_valid_messages,
    original_envelope_columns,
    filter_valid_messages,
)
from hitloom.schema import ENVELOPE_SCHEMA
from hitloom.sources.scratch import cached
from hitloom.sources.tables import BatchLabel, Table


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of invalid messages with their ``error``. Envelopes stay intact for replay."""
    return Table(spark, path, f"{ENVELOPE_SCHEMA}, error string")


class IngestPolicy:
    """A job's expected wire format and its policy for invalid messages.

    Invalid messages are skipped. If ``quarantine`` is a table path, they are also written there. If
    ``strict`` is set, the first invalid message fails the job instead.

    Quarantine writes are idempotent. Streaming jobs rely on the micro-batch ``label`` for this.
    Without a label, messages are skipped if their topic, partition and offset are already quarantined.
    """

    def __init__(
        self, wire_format: str, quarantine: str | None = None, strict: bool = False
    ):
        if quarantine and strict:
            raise ValueError(
                "a strict job stops at an invalid message and has no quarantine"
            )
        self.wire_format = wire_format
        self.quarantine = quarantine
        self.strict = strict
        self._table: Table | None = None

    def requests(self, envelopes: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Decode the request ``fields`` of valid messages, without quarantining invalid ones."""
        return decode_valid_messages(envelopes, self.wire_format, fields, self.strict)

    def set_aside(self, envelopes: DataFrame, label: BatchLabel | None = None) -> None:
        """Quarantine the invalid messages in a batch."""
        self._keep_invalid(
            decode_messages(envelopes, self.wire_format, fields=[]), label
        )

    @contextmanager
    def receive(
        self,
        envelopes: DataFrame,
        fields: Sequence[str],
        label: BatchLabel | None = None,
        reused: bool = False,
    ) -> Iterator[DataFrame]:
        """Decode a batch once, quarantine its invalid messages and yield the valid ones.

        The raw key and value columns are dropped. Set ``reused`` to cache the decoded batch if the
        ``with`` block runs more than one action on it.
        """
        if not (self.quarantine or reused):
            yield self.requests(envelopes, fields).drop("msg_key", "msg_value")
            return
        is_invalid = F.col("error").isNotNull()
        raw_if_invalid = {
            name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")
        }
        decoded = decode_messages(envelopes, self.wire_format, fields).withColumns(
            raw_if_invalid
        )
        with cached(decoded):
            if self.quarantine:
                self._keep_invalid(decoded, label)
            yield filter_valid_messages(decoded, self.strict).drop(*raw_if_invalid)

    def _keep_invalid(self, decoded: DataFrame, label: BatchLabel | None) -> None:
        self._table = self._table or quarantine_table(
            decoded.sparkSession, self.quarantine
        )
        invalid = decoded.filter(F.col("error").isNotNull()).select(
            *original_envelope_columns(), "error"
        )
        if label is None and self._table.exists():
            join_keys = ["topic", "partition", "offset"]
            invalid = invalid.join(self._table.read(), join_keys, "left_anti")
        self._table.append(invalid, label)
