"""Test streaming jobs across micro-batch boundaries, restarts and crash recovery."""

import random
import time
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException

from hitloom.intake import IngestPolicy, quarantine_table
from hitloom.plans import agents, clients, ingesting, topics, traffic
from hitloom.schema import REQUEST_SCHEMA
from hitloom.sources.datasets import read_table, stream_parquet
from hitloom.sources.tables import Table
from hitloom.sources.topics import FileTopic, read_topic_stream
from hitloom.streaming import (
    counts,
    first_seen,
    landing,
    leaderboards,
    matching,
    sessions,
)
from hitloom.streaming.runner import StreamConfig, write_snapshots
from tests.odd_data import make_edge_case_tables
from tests.plain_codecs import from_avro, from_json, to_avro, to_json
from tests.support import (
    MIDNIGHT,
    REQUEST_ARROW_SCHEMA,
    Request,
    assert_same_rows,
    fail_before_commit_marker,
    fail_on_move_to,
    deliver,
    message,
    collect_tuples,
    run_sql,
    write_dataset,
)

TABLES = make_edge_case_tables()


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("odd"), **TABLES)


class StreamingJobHarness:
    """Manage the directories of a streaming job, reading one input file per micro-batch."""

    def __init__(self, spark, base_dir):
        self.spark, self.folder = spark, base_dir
        self.output = f"{base_dir}/output"
        self.quarantine = f"{base_dir}/quarantine"
        self.schedule = StreamConfig(f"{base_dir}/checkpoint")

    def deliver(self, messages, topic="topic"):
        deliver(self.folder / topic, messages)

    def deliver_agents(self, user_agents):
        self.deliver(
            [message(to_avro(Request(user_agent=agent))) for agent in user_agents]
        )

    def stream(self, topic="topic"):
        return read_topic_stream(self.spark, str(self.folder / topic), per_trigger=1)

    def run(self, start_job, policy, *extra_args):
        start_job(self.stream(), policy, self.output, self.schedule, *extra_args).wait()

    def forget_last_commit(self):
        """Delete each checkpoint's latest commit to simulate a crash just after a batch write."""
        for commit_log in self.folder.glob("checkpoint/**/commits"):
            last_batch_id = max(int(path.name) for path in commit_log.glob("[0-9]*"))
            (commit_log / str(last_batch_id)).unlink()
            (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def stage(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path)


def split_rows(rows, *split_fractions):
    boundaries = [
        0,
        *(int(fraction * len(rows)) for fraction in split_fractions),
        len(rows),
    ]
    return [rows[start:end] for start, end in pairwise(boundaries)]


def count_rows_per_folder(spark, table):
    return [spark.read.parquet(folder).count() for folder in table.folders()]


def run_with_crash_and_replay(harness, deliver_batch, run_job):
    """Process three batches; the second crashes before its output commits and is later replayed."""
    deliver_batch(0)
    run_job()
    deliver_batch(1)
    with fail_before_commit_marker(harness.output), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        run_job()
    run_job()
    harness.forget_last_commit()
    deliver_batch(2)
    run_job()


# Job name -> (wire format, start function, output table factory, SQL for the expected result).
CONSUMERS = {
    "agents": (
        "avro",
        leaderboards.start_agent_leaderboard,
        leaderboards.agent_board,
        agents.AGENT_LEADERBOARD_STREAM_SQL,
    ),
    "browsers": (
        "json",
        leaderboards.start_browser_leaderboard,
        leaderboards.browser_board,
        traffic.BROWSER_LEADERBOARD_STREAM_SQL,
    ),
    "batches": (
        "avro",
        counts.start_batch_counts,
        counts.batch_counts,
        agents.AGENT_COUNTS_PER_BATCH_SQL,
    ),
    "windows": (
        "avro",
        counts.start_window_counts,
        counts.window_counts,
        agents.WINDOW_COUNTS_LATE_STREAM_SQL,
    ),
    "ingest": (
        "json",
        landing.start_ingest,
        landing.landed_requests,
        f"SELECT * EXCLUDE valid FROM ({ingesting.INGEST_JSON_TOPIC_SQL}) WHERE valid",
    ),
    "dedupe": (
        "json",
        first_seen.start_dedupe,
        first_seen.unique_requests,
        ingesting.DEDUPE_REQUESTS_STREAM_SQL,
    ),
    "alerts": (
        "avro",
        first_seen.start_agent_alerts,
        first_seen.agent_alerts,
        agents.NEW_AGENTS_STREAM_SQL,
    ),
    "sessions": (
        "avro",
        sessions.start_sessions,
        sessions.session_table,
        clients.CLIENT_SESSIONS_STREAM_SQL,
    ),
}


@pytest.mark.parametrize("name", CONSUMERS)
def test_output_is_unaffected_by_batching_crashes_and_replays(
    spark, stage, odd_dir, name
):
    wire_format, start_job, open_table, expected_sql = CONSUMERS[name]
    messages = TABLES[f"{wire_format}_topic"]
    late_path = f"{stage.folder}/late"
    extra_args = {
        "windows": [late_path],
        "alerts": [read_table(spark, odd_dir, "agent_pool")],
    }.get(name, [])
    run_with_crash_and_replay(
        stage,
        lambda index: stage.deliver(split_rows(messages, 0.3, 0.9)[index]),
        lambda: stage.run(
            start_job, IngestPolicy(wire_format, stage.quarantine), *extra_args
        ),
    )

    columns, expected = run_sql(odd_dir, expected_sql)
    assert_same_rows(open_table(spark, stage.output).read().select(columns), expected)
    decode = from_avro if wire_format == "avro" else from_json
    rejected_df = quarantine_table(spark, stage.quarantine).read()
    assert_same_rows(
        rejected_df.select(rejected_df.columns[:5]),
        [m[:5] for m in messages if not decode(m[1])],
    )
    if name == "windows":
        assert landing.landed_requests(spark, late_path).read().count() == sum(
            r[3] for r in expected
        )


@pytest.mark.parametrize("name", ["dedupe", "alerts"])
def test_first_seen_results_are_independent_of_partition_order(
    spark, stage, odd_dir, name
):
    wire_format, start_job, open_table, expected_sql = CONSUMERS[name]
    for partition in (2, 0, 1):
        stage.deliver(
            [row for row in TABLES[f"{wire_format}_topic"] if row[3] == partition]
        )
    extra_args = [read_table(spark, odd_dir, "agent_pool")] if name == "alerts" else []
    stage.run(start_job, IngestPolicy(wire_format), *extra_args)
    columns, expected = run_sql(odd_dir, expected_sql)
    assert_same_rows(open_table(spark, stage.output).read().select(columns), expected)


def test_write_snapshots_persists_streaming_aggregation(spark, stage):
    for uuids in ("aab", "bc"):
        deliver(stage.folder / "requests", map(Request, uuids), REQUEST_ARROW_SCHEMA)
    requests_df = stream_parquet(spark, f"{stage.folder}/requests", REQUEST_SCHEMA, 1)
    table = Table(spark, stage.output, "uuid string, count bigint")
    write_snapshots(requests_df.groupBy("uuid").count(), table, stage.schedule).wait()
    assert_same_rows(table.read(), [("a", 2), ("b", 2), ("c", 1)])


def test_sliding_windows_are_unaffected_by_batching_crashes_and_replays(
    spark, stage, odd_dir
):
    def run_job():
        stream = stream_parquet(spark, f"{stage.folder}/requests", REQUEST_SCHEMA)
        counts.start_sliding_traffic(stream, stage.output, stage.schedule).wait()

    batches = split_rows(TABLES["requests"], 0.3, 0.6)
    run_with_crash_and_replay(
        stage,
        lambda index: deliver(
            stage.folder / "requests", batches[index], REQUEST_ARROW_SCHEMA
        ),
        run_job,
    )
    _, expected = run_sql(odd_dir, traffic.SLIDING_BROWSER_TRAFFIC_STREAM_SQL)
    assert_same_rows(counts.sliding_traffic(spark, stage.output).read(), expected)


@pytest.mark.parametrize(
    "order", [(0, 1, 2), (2, 0, 1)], ids=["in order", "out of order"]
)
def test_matching_is_unaffected_by_batching_crashes_and_replays(
    spark, stage, odd_dir, order
):
    def deliver_batch(index):
        stage.deliver(split_rows(TABLES["json_topic"], 0.2, 0.7)[order[index]], "json")
        stage.deliver(split_rows(TABLES["avro_topic"], 0.3, 0.5)[order[index]], "avro")

    def run_job():
        streams = stage.stream("json"), stage.stream("avro")
        matching.start_matching(*streams, stage.output, stage.schedule).wait()

    run_with_crash_and_replay(stage, deliver_batch, run_job)
    _, expected = run_sql(odd_dir, topics.TOPIC_MATCH_STREAM_SQL)
    table = matching.open_match_table(spark, stage.output)
    assert_same_rows(table.read(), expected)
    assert len(table.folders()) == 3


def test_matching_writes_incrementally_while_one_topic_is_idle(spark, stage):
    def run_job():
        streams = stage.stream("json"), stage.stream("avro")
        matching.start_matching(*streams, stage.output, stage.schedule).wait()
        return matching.open_match_table(spark, stage.output)

    stage.deliver([], "avro")
    for day in range(3):
        requests = (Request(f"{day}-{i}") for i in range(100))
        stage.deliver(
            [
                message(to_json(request), MIDNIGHT + day * 86_400)
                for request in requests
            ],
            "json",
        )
    assert count_rows_per_folder(spark, run_job()) == [100, 100, 100]
    arrivals_dir = stage.folder / "checkpoint" / "arrivals"
    assert spark.read.parquet(str(arrivals_dir)).count() == 300

    # Corrupt the later partitions: matching a late message should read only its own time range.
    for partition_dir in sorted(arrivals_dir.glob("period=*"))[1:]:
        (partition_dir / "part-damaged.parquet").write_text("not to be read")
    stage.deliver([message(to_avro(Request("0-7")), MIDNIGHT - 300)], "avro")
    table = run_job()
    assert count_rows_per_folder(spark, table) == [100, 100, 100, 1]
    assert Counter(collect_tuples(table.read().select("lag_micros"))) == {
        (None,): 299,
        (-300_000_000,): 1,
    }


def test_matching_is_exact_for_skewed_join_key(spark, tmp_path):
    # Two synthetic bursts share a UUID but fall just outside each other's join window.
    # One extra Avro message is within range of half of the JSON burst.
    json_payload = to_json(Request())
    avro_payload = to_avro(Request())
    data_dir = write_dataset(
        tmp_path,
        json_topic=[message(json_payload, MIDNIGHT + i % 2) for i in range(5_000)],
        avro_topic=[
            message(avro_payload, MIDNIGHT + seconds)
            for seconds in [301] + [302] * 3_000
        ],
    )
    _, expected = run_sql(data_dir, topics.TOPIC_MATCH_STREAM_SQL)
    assert Counter(row[-1] for row in expected) == {None: 2_500, 300_000_000: 2_500}
    assert_same_rows(topics.topic_match_stream(spark, data_dir), expected)


def test_writes_only_changed_sessions_and_merges_sessions_on_late_request(spark, stage):
    def deliver_requests(ips, *seconds):
        requests = [
            Request(ip=ip, timestamp=MIDNIGHT + second)
            for ip in ips
            for second in seconds
        ]
        stage.deliver(
            [message(to_avro(request), request.timestamp) for request in requests]
        )

    deliver_requests([f"early {i}" for i in range(50)], 0, 3_000)
    deliver_requests([f"later {i}" for i in range(100)], 3_100)
    deliver_requests(["early 0"], 200_000)
    deliver_requests(["early 0"], 1_500)
    deliver_requests([])
    stage.run(sessions.start_sessions, IngestPolicy("avro"))

    table = sessions.session_table(spark, stage.output)
    assert count_rows_per_folder(spark, table) == [100, 100, 1, 2, 0]
    actual_df = (
        table.read()
        .filter("ip = 'early 0'")
        .selectExpr("session_end - session_start", "count")
    )
    assert_same_rows(actual_df, [(3_000, 3), (0, 1)])


def test_leaderboard_processes_only_new_messages_after_restart(spark, stage):
    def run_job():
        job = leaderboards.start_agent_leaderboard(
            stage.stream(),
            IngestPolicy("avro", stage.quarantine),
            stage.output,
            stage.schedule,
        )
        job.wait()
        leaderboard = leaderboards.agent_board(spark, stage.output)
        rows_per_file = [
            collect_tuples(spark.read.parquet(f))
            for f in sorted(leaderboard.read().inputFiles())
        ]
        return sum(p.numInputRows for p in job.query.recentProgress), sum(
            rows_per_file, []
        )

    stage.deliver_agents(["Chrome", "Chrome", None, "Firefox"])
    stage.deliver_agents([None, None, "Opera", ""])
    tied_rows = [("", 1, 3), ("Firefox", 1, 3), ("Opera", 1, 3)]
    assert run_job() == (8, [(None, 3, 1), ("Chrome", 2, 2), *tied_rows])
    stage.deliver_agents(["Chrome", "Chrome"])
    assert run_job() == (2, [("Chrome", 4, 1), (None, 3, 2), *tied_rows])
    assert run_job() == (0, [("Chrome", 4, 1), (None, 3, 2), *tied_rows])


def test_job_with_trigger_interval_runs_until_stopped(spark, stage):
    stage.deliver_agents(["a"])
    config = StreamConfig(stage.schedule.checkpoint, every=1)
    job = counts.start_batch_counts(
        stage.stream(), IngestPolicy("avro"), stage.output, config, 60
    )
    job.query.processAllAvailable()
    stage.deliver(
        [
            message(to_avro(Request(user_agent="a")), MIDNIGHT + seconds)
            for seconds in (59, 60)
        ]
    )
    deadline = time.monotonic() + 60
    while len(counts.batch_counts(spark, stage.output).folders()) < 2:
        assert time.monotonic() < deadline
        time.sleep(0.1)
    job.stop()
    actual_df = counts.batch_counts(spark, stage.output).read()
    assert_same_rows(actual_df, [(MIDNIGHT, "a", 2), (MIDNIGHT + 60, "a", 1)])


@pytest.mark.parametrize(
    "start", [leaderboards.start_agent_leaderboard, counts.start_batch_counts]
)
def test_strict_mode_fails_on_invalid_message(stage, start):
    stage.deliver([message(to_avro(Request())), message(to_json(Request()), offset=17)])
    with pytest.raises(StreamingQueryException, match="offset 17"):
        stage.run(start, IngestPolicy("avro", strict=True))


def test_top_agents_respect_error_bound_and_counter_limit(spark, stage):
    rng = random.Random(0)
    max_counters = 20
    exact_counts = Counter()
    for heavy_hitters in ([], [None] * 300, ["steady"] * 10, ["sudden"] * 250):
        user_agents = [
            *heavy_hitters,
            *["steady"] * 55,
            *(str(rng.randrange(90)) for _ in range(350)),
        ]
        exact_counts.update(user_agents)
        stage.deliver_agents(user_agents)
    stage.run(leaderboards.start_top_agents, IngestPolicy("avro"), max_counters)
    stage.forget_last_commit()
    stage.run(leaderboards.start_top_agents, IngestPolicy("avro"), max_counters)

    assert (
        leaderboards.read_top_agents(spark, stage.output, share=0).count()
        == max_counters
    )
    top_agents = leaderboards.read_top_agents(spark, stage.output, share=0.1).collect()
    assert {row.user_agent for row in top_agents} == {None, "steady", "sudden"}
    for agent, estimate, total in top_agents:
        assert total == exact_counts.total()
        assert 0 <= exact_counts[agent] - estimate <= total / max_counters


def test_publisher_and_bridge_resume_without_data_loss(spark, stage):
    json_topic = FileTopic(f"{stage.folder}/json")
    avro_topic = FileTopic(f"{stage.folder}/avro")
    for uuids in ("ab", "cd"):
        deliver(stage.folder / "requests", map(Request, uuids), REQUEST_ARROW_SCHEMA)
        requests_df = stream_parquet(spark, f"{stage.folder}/requests", REQUEST_SCHEMA)
        landing.start_publishing(requests_df, json_topic, stage.schedule, "json").wait()
        bridge_config = StreamConfig(f"{stage.folder}/bridging")
        landing.start_bridge(
            json_topic.stream(spark), IngestPolicy("json"), avro_topic, bridge_config
        ).wait()
    expected = [(uuid.encode(), to_avro(Request(uuid))) for uuid in "abcd"]
    assert_same_rows(avro_topic.read(spark).select("key", "value"), expected)


def test_bridge_writes_no_duplicate_offsets_after_crash_or_replay(spark, stage):
    def run_job():
        landing.start_bridge(
            stage.stream(), IngestPolicy("json"), target_topic, stage.schedule
        ).wait()

    target_topic = FileTopic(stage.output)
    stage.deliver([message(to_json(Request()), offset=offset) for offset in range(3)])
    with fail_on_move_to(f"{stage.output}/part-"):
        with pytest.raises(StreamingQueryException, match="Crash"):
            run_job()
    run_job()
    stage.forget_last_commit()
    run_job()
    assert_same_rows(target_topic.read(spark).select("offset"), [(0,), (1,), (2,)])
