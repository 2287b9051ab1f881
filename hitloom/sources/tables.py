"""Tables with exactly-once batch writes, for streaming jobs and incremental merges.

Each write goes to a new directory and becomes visible only once its commit marker exists::

    <path>/commit=7/part-*.parquet
    <path>/_commits/0000000007

Only the latest marker is read. It records the active directories and each stream's last committed
batch, so neither its size nor the cost of a write grows with the number of commits. A table has one
writer at a time, which deletes only its own superseded commits and never pre-existing ones.
"""

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.sources.files import Location


class BatchLabel(NamedTuple):
    """Idempotency key for a batch. Numbers increase within each name, such as a stream's name."""

    name: str
    number: int = 0


class _CommitMarker(NamedTuple):
    first: int
    last: int
    abandoned: list[int]
    labels: dict[str, int]
    note: dict


class Table:
    """A table made up of the rows from its last ``replace`` and every subsequent ``append``.

    An instance sees the commits that existed when it was created, plus its own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._markers = Location(spark, f"{path}/_commits")
        self._latest = self._markers.names()[-1:]
        self._state = _CommitMarker(0, -1, [], {}, {})
        if self._latest:
            self._state = _CommitMarker(
                **json.loads((self._markers / self._latest[0]).read_text())
            )
        self._own_folders: set[str] = set()
        self._own_markers: list[Location] = []

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._latest)

    def has(self, label: BatchLabel | None) -> bool:
        """Return whether the batch identified by ``label`` is already committed."""
        return label is not None and label.number <= self._state.labels.get(
            label.name, -1
        )

    def note(self) -> dict:
        """Return the metadata stored with the latest commit."""
        return self._state.note

    def folders(self) -> list[str]:
        """Return the active commit directories, oldest first. All others are obsolete."""
        first_commit, last_commit, abandoned, *_ = self._state
        return [
            self._folder(commit_id)
            for commit_id in range(first_commit, last_commit + 1)
            if commit_id not in abandoned
        ]

    def read(self) -> DataFrame:
        return self._scan(self.folders())

    def read_writes(self, start: int = 0) -> DataFrame:
        """Read the rows in ``folders()[start:]`` as written, without merging commits."""
        return self._scan(self.folders()[start:])

    def append(
        self, df: DataFrame, label: BatchLabel | None = None, note: dict | None = None
    ) -> None:
        """Append ``df``, unless the batch identified by ``label`` is already committed."""
        if not self.has(label):
            self._commit(df, label, note, replacing=False)

    def replace(
        self, df: DataFrame, label: BatchLabel | None = None, note: dict | None = None
    ) -> None:
        """Overwrite the table with ``df``, unless the batch ``label`` is already committed.

        The previous version is retained on disk for in-flight readers.
        """
        if self.has(label):
            return
        obsolete_dirs = self._own_folders.difference(self.folders())
        self._commit(df, label, note, replacing=True)
        for commit_dir in obsolete_dirs:
            Location(self._spark, commit_dir).remove()
        self._own_folders -= obsolete_dirs

    def _commit(
        self,
        df: DataFrame,
        label: BatchLabel | None,
        note: dict | None,
        replacing: bool,
    ):
        first_commit, last_commit, abandoned, labels, _ = self._state
        commit_id = last_commit + 1
        # An interrupted write leaves a directory without a marker. It is skipped and never read.
        while Location(self._spark, self._folder(commit_id)).exists():
            abandoned = [*abandoned, commit_id]
            commit_id = commit_id + 1
        self._write(df, self._folder(commit_id))

        if replacing:
            first_commit, abandoned = commit_id, []
        labels = labels | ({label.name: label.number} if label else {})
        self._mark(
            _CommitMarker(first_commit, commit_id, abandoned, labels, note or {})
        )
        self._own_folders.add(self._folder(commit_id))

    def _mark(self, state: _CommitMarker) -> None:
        staged_marker = Location(
            self._spark, f"{self._folder(state.last)}/_marker-{uuid.uuid4().hex}"
        )
        staged_marker.create(json.dumps(state._asdict()))
        if self._markers.names()[-1:] != self._latest:
            raise RuntimeError(f"another writer has changed the table at {self._path}")
        marker_name = f"{state.last:010d}"
        staged_marker.move_to(self._markers / marker_name)
        self._state, self._latest = state, [marker_name]
        self._own_markers.append(self._markers / marker_name)
        if len(self._own_markers) > 2:
            self._own_markers.pop(0).remove()

    def _write(self, df: DataFrame, commit_dir: str) -> None:
        df.write.parquet(commit_dir)

    def _scan(self, commit_dirs: Sequence[str], numbered: bool = False) -> DataFrame:
        """Read ``commit_dirs``, including the ``commit`` ID column if ``numbered`` is set."""
        schema = f"{self._schema}, commit bigint"
        if commit_dirs:
            df = (
                self._spark.read.schema(schema)
                .option("basePath", self._path)
                .parquet(*commit_dirs)
            )
        else:
            df = self._spark.createDataFrame([], schema).limit(0)
        return df if numbered else df.drop("commit")

    def _folder(self, commit_id: int) -> str:
        return f"{self._path}/commit={commit_id}"


class _AutoCompactingTable(Table):
    """A table that merges commits on read and compacts them once they exceed ``max_commits``."""

    max_commits = 256

    def append(
        self, df: DataFrame, label: BatchLabel | None = None, note: dict | None = None
    ) -> None:
        super().append(df, label, note)
        if len(self.folders()) > self.max_commits:
            self.replace(self.read(), note=self.note())


class MergeOnReadTable(_AutoCompactingTable):
    """A table of appended deltas, such as partial counts, that are merged on read.

    The cost of an update depends on the size of the delta, not of the table. ``merge_fn`` combines
    rows from multiple commits and must be a no-op on the rows of a single commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge_fn

    def read(self) -> DataFrame:
        df = super().read()
        return self._merge(df) if len(self.folders()) > 1 else df


class UpsertTable(_AutoCompactingTable):
    """A table with one row per key, where appended rows are upserted by key.

    Keys must be non-null and unique within each write.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key, applying ``prefilter`` before deduplication."""
        commit_dirs = self.folders()
        base_df = prefilter(self._scan(commit_dirs[:1]))
        if len(commit_dirs) <= 1:
            return base_df
        updates_df = prefilter(
            self._scan(commit_dirs[1:], numbered=len(commit_dirs) > 2)
        )
        # Aggregate only the updates. The base commit holds most rows and needs just an anti join.
        unchanged_df = base_df.join(updates_df, self.key, "left_anti")
        if len(commit_dirs) > 2:
            latest_row = F.max_by(F.struct(*base_df.columns), "commit").alias("row")
            updates_df = updates_df.groupBy(self.key).agg(latest_row).select("row.*")
        return updates_df.unionByName(unchanged_df)


class ConsoleSink:
    """A table-like sink that prints every row, or the first ``max_rows`` of a sorted write."""

    def __init__(self, max_rows: int | None = None):
        self._first = max_rows

    def has(self, label: BatchLabel | None) -> bool:
        return False

    def append(self, df: DataFrame, label: BatchLabel | None = None) -> None:
        if self._first is not None:
            df.show(self._first, truncate=False)
            return
        for row in df.toLocalIterator():
            print(json.dumps(row.asDict(), ensure_ascii=False))

    replace = append


Sink = Table | ConsoleSink
