"""Test tables, topics and scratch storage."""

from datetime import datetime, timedelta, timezone
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hitloom.jobs.publish import publish_requests
from hitloom.session import default_settings
from hitloom.sources.outputs import AppendOnlyDirectory, overwrite_parquet
from hitloom.sources.scratch import new_scratch_path, materialize
from hitloom.sources.tables import UpsertTable, BatchLabel, MergeOnReadTable, Table
from hitloom.sources.topics import FileTopic, KafkaTopic, open_topic, read_topic_text
from tests.support import (
    MIDNIGHT,
    Crash,
    Request,
    fail_on_move_to,
    deliver,
    make_df,
    message,
    make_requests_df,
    collect_tuples,
)


def ids(spark, path):
    return sorted(
        row_id for (row_id,) in Table(spark, str(path), "id bigint").read().collect()
    )


def test_append_is_idempotent_per_batch_label(spark, tmp_path):
    for label in ["a/b.c", "other", "a/b.c"]:
        Table(spark, str(tmp_path), "id bigint").append(
            spark.range(2), BatchLabel(label)
        )
    assert ids(spark, tmp_path) == [0, 0, 1, 1]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    label = BatchLabel("second")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()), label
        )
    assert ids(spark, tmp_path) == [0, 1]

    spark.range(50, 60).write.parquet(f"{tmp_path}/commit=2")
    assert ids(spark, tmp_path) == [0, 1]
    table.replace(spark.range(3), label)
    assert ids(spark, tmp_path) == [0, 1, 2]


def test_run_retains_only_its_last_two_snapshots_and_commit_markers(spark, tmp_path):
    for batch_ids in (range(1), range(1, 13)):
        table = Table(spark, str(tmp_path), "id bigint")
        for batch_id in batch_ids:
            table.replace(
                spark.range(batch_id, numPartitions=1), BatchLabel("stream", batch_id)
            )
    commit_dirs = tmp_path.glob("commit=*")
    markers = list(tmp_path.glob("_commits/0*"))
    assert {commit_dir.name for commit_dir in commit_dirs} == {
        "commit=0",
        "commit=11",
        "commit=12",
    }
    assert {int(marker.name) for marker in markers} == {0, 11, 12}
    assert all(marker.stat().st_size < 100 for marker in markers)
    reopened = Table(spark, str(tmp_path), "id bigint")
    assert reopened.has(BatchLabel("stream", 5)) and not reopened.has(
        BatchLabel("stream", 13)
    )


def test_overwrite_parquet_keeps_output_on_failure_and_rejects_unrelated_files(
    spark, tmp_path
):
    overwrite_parquet(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException):
        overwrite_parquet(
            spark.range(9).filter("assert_true(id < 8) IS NULL"), str(tmp_path)
        )
    assert spark.read.parquet(str(tmp_path)).count() == 2

    (tmp_path / "notes.txt").write_text("somebody's own")
    with pytest.raises(ValueError, match="notes.txt"):
        overwrite_parquet(spark.range(3), str(tmp_path))


def test_partial_append_is_recovered_by_appending_missing_rows(spark, tmp_path):
    path = f"{tmp_path}/numbers"
    df = spark.range(4, numPartitions=2)
    directory = AppendOnlyDirectory(spark, path, "id bigint")
    assert not directory.exists() and directory.read().isEmpty()
    with fail_on_move_to(f"{path}/part-00001"), pytest.raises(Crash):
        directory.append(df)

    appended_df = directory.append(df.join(directory.read(), "id", "left_anti"))
    assert sorted(collect_tuples(appended_df)) == [(2,), (3,)]
    assert sorted(collect_tuples(spark.read.parquet(path))) == collect_tuples(df)
    with pytest.raises(ValueError, match="numbers"):
        AppendOnlyDirectory(spark, str(tmp_path), "id bigint").append(df)


def test_concurrent_writer_is_detected(spark, tmp_path):
    first_writer, second_writer = (
        Table(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    first_writer.append(spark.range(1))
    with pytest.raises(RuntimeError, match="another writer"):
        second_writer.append(spark.range(5))
    assert ids(spark, tmp_path) == [0]


def test_tables_merge_on_read_and_compaction_preserves_rows(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    schema = "key string, amount bigint"
    expected = {
        UpsertTable(spark, f"{tmp_path}/keyed", schema, ["key"]): [
            ("a", 1),
            ("b", 3),
            ("c", 2),
        ],
        MergeOnReadTable(spark, f"{tmp_path}/totals", schema, sum_by_key): [
            ("a", 1),
            ("b", 6),
            ("c", 2),
        ],
    }
    for table, expected_rows in expected.items():
        for amount, keys in enumerate(["ab", "bc", "b"], 1):
            batch_df = make_df(spark, key=list(keys), amount=[amount] * len(keys))
            table.append(batch_df, note={"last": amount})
        assert sorted(collect_tuples(table.read())) == expected_rows
        table.max_commits = 3
        table.append(batch_df.limit(0), note={"last": 4})
        assert sorted(collect_tuples(table.read())) == expected_rows
        assert (len(table.folders()), table.note()) == (1, {"last": 4})


def test_append_remains_idempotent_after_auto_compaction(spark, tmp_path):
    def append_and_read(batch_id):
        table = UpsertTable(spark, str(tmp_path), "key string, amount bigint", ["key"])
        table.max_commits = 2
        table.append(
            make_df(spark, key=["a"], amount=[batch_id]), BatchLabel("batch", batch_id)
        )
        assert len(table.folders()) <= 2
        return collect_tuples(table.read())

    assert [append_and_read(batch_id) for batch_id in (1, 2, 3, 1, 4)] == [
        [("a", n)] for n in (1, 2, 3, 3, 4)
    ]


def test_publish_appends_at_new_offsets(spark, tmp_path):
    topic = FileTopic(f"{tmp_path}/clicks")
    for uuids in ("abcdef", "uvwxyz"):
        stats = publish_requests(make_requests_df(spark, map(Request, uuids)), topic)
        assert stats.messages == 6 and stats.messages_per_second > 0

    log = sorted(topic.read(spark).collect(), key=lambda row: row.key)
    assert b"".join(row.key for row in log) == b"abcdefuvwxyz"
    assert {row.topic for row in log} == {"clicks"}
    assert len({(row.partition, row.offset) for row in log}) == 12
    assert max(row.offset for row in log[:6]) < min(row.offset for row in log[6:])


def test_bounded_read_includes_start_and_excludes_end(spark, tmp_path):
    seconds = [-0.000001, 0, 59.999999, 60]
    deliver(
        tmp_path,
        [message(str(second).encode(), MIDNIGHT + second) for second in seconds],
    )
    start = datetime(2024, 3, 14)
    end = datetime(2024, 3, 14, 1, 1, tzinfo=timezone(timedelta(hours=1)))
    actual = read_topic_text(spark, FileTopic(str(tmp_path)), start, end)
    assert [row.text for row in actual.collect()] == ["0", "59.999999"]


def test_open_topic_parses_kafka_and_file_uris():
    assert open_topic("kafka://a:9092,b:9092/clicks", 5) == KafkaTopic(
        "a:9092,b:9092", "clicks", 5
    )
    assert open_topic("hdfs://cluster/logs/clicks") == FileTopic(
        "hdfs://cluster/logs/clicks"
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:9092")


def test_kafka_topic_passes_expected_connector_options():
    """Check only the options passed to the Kafka connector; no broker is involved."""
    topic = open_topic("kafka://a:9092/clicks?kafka.security.protocol=SSL", 500)
    connection_options = {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.security.protocol": "SSL",
    }
    mock_spark = MagicMock()
    mock_messages = MagicMock()

    topic.stream(mock_spark)
    mock_spark.readStream.format.assert_called_with("kafka")
    assert mock_spark.readStream.format().options.call_args.kwargs == {
        **connection_options,
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
        "maxOffsetsPerTrigger": "500",
    }
    topic.read(
        mock_spark, *(datetime.fromtimestamp(ts, timezone.utc) for ts in (7, 8.0005))
    )
    read_options = mock_spark.read.format().options.call_args.kwargs
    assert (read_options["startingTimestamp"], read_options["endingTimestamp"]) == (
        "7000",
        "8001",
    )
    topic.send(mock_messages)
    write_options = mock_messages.select().write.format().options.call_args.kwargs
    assert write_options == {**connection_options, "topic": "clicks"}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = MagicMock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")


def test_default_settings_do_not_override_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "3",
            "77",
        )
    assert spark.conf.get(unset_key, None) is None
