import pytest

from hitloom.cli import main
from hitloom.sources.csv_files import read_csv_export
from hitloom.streaming.counts import batch_counts, sliding_traffic
from hitloom.streaming.first_seen import agent_alerts, unique_requests
from hitloom.streaming.landing import landed_requests
from hitloom.streaming.leaderboards import browser_board
from hitloom.streaming.matching import open_match_table
from hitloom.streaming.scoring import open_scores_table
from hitloom.streaming.sessions import session_table
from tests.plain_codecs import to_avro, to_csv
from tests.support import Request, deliver, message, write_dataset

LONG_AGENT = "Made-up agent " * 9 + "Chrome/1"
STORED_REQUESTS = [Request("a", user_agent=LONG_AGENT), Request("b")]


@pytest.fixture
def hitloom(spark, tmp_path, capsys, monkeypatch):
    """Return a function that runs a CLI command and returns its output. @ expands to tmp_path."""
    monkeypatch.setattr("hitloom.cli.build_session", lambda name: spark)
    write_dataset(
        tmp_path,
        requests=STORED_REQUESTS,
        agent_pool=[(1, LONG_AGENT)],
        search_words=[(1, "word")],
        salted_csv=[
            (1, "made-up.csv", to_csv(Request())),
            (2, "made-up.csv", "cut,short"),
        ],
    )

    def run(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return "".join(capsys.readouterr())

    return run


def test_producer_bridge_and_consumers_end_to_end(spark, tmp_path, hitloom):
    assert "40 messages" in hitloom(
        "generate --rows 40 --agents @agent_pool.parquet --topic @json"
    )
    assert '{"uuid":' in hitloom("dump --topic @json --start 2020-01-01")
    hitloom("bridge --topic @json --target @avro --checkpoint @c1")

    assert LONG_AGENT in hitloom("leaderboard --topic @avro --checkpoint @c2 --strict")
    assert LONG_AGENT in hitloom(
        "top-agents --topic @avro --checkpoint @c7 --output @top"
    )
    hitloom(
        "batch-counts --topic @avro --checkpoint @c3 --output @counts --interval 60"
    )
    assert (
        batch_counts(spark, f"{tmp_path}/counts")
        .read()
        .agg({"count": "sum"})
        .first()[0]
        == 40
    )
    hitloom("ingest --topic @json --wire-format json --checkpoint @c4 --output @landed")
    hitloom(
        "window-counts --topic @avro --checkpoint @c5 --output @windows --late-output @late"
    )
    for table in ("landed", "late"):
        assert landed_requests(spark, f"{tmp_path}/{table}").read().count() == 40
    hitloom(
        "match --json-topic @json --avro-topic @avro --checkpoint @c6 --output @pairs"
    )
    assert (
        open_match_table(spark, f"{tmp_path}/pairs")
        .read()
        .filter("lag_micros = 0")
        .count()
        == 40
    )


def test_reports_invalid_input_and_usage_errors(hitloom, capsys):
    hitloom("publish --requests @requests.parquet --topic @json")
    assert "2 messages are not valid avro" in hitloom(
        "leaderboard --topic @json --checkpoint @c1"
    )
    assert "2 requests recovered" in hitloom(
        "recover --quarantine @c1/invalid --output @rescued"
    )
    error_cases = {
        "leaderboard --topic @json --checkpoint @c2 --strict": "invalid message (negative_length)",
        "export --requests @agent_pool.parquet --output @csv": "lacks the columns uuid",
        "publish --requests @requests.parquet --topic @json --every 5": "needs a checkpoint",
    }
    for command, expected_error in error_cases.items():
        with pytest.raises(SystemExit, match="1"):
            hitloom(command)
        assert expected_error in capsys.readouterr().err.splitlines()[-1]


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        ("dedupe --topic @t", unique_requests, 2),
        ("sessions --topic @t", session_table, 1),
        ("new-agents --topic @t --known @salted_requests.parquet", agent_alerts, 1),
        ("browser-leaderboard --topic @t", browser_board, 2),
        ("sliding-traffic --requests @requests.parquet", sliding_traffic, 6),
    ],
)
def test_streaming_commands_write_expected_row_counts(
    spark, tmp_path, hitloom, line, table, rows
):
    deliver(
        tmp_path / "t",
        [message(to_avro(request), request.timestamp) for request in STORED_REQUESTS],
    )
    hitloom(f"{line} --checkpoint @c --output @output")
    assert table(spark, f"{tmp_path}/output").read().count() == rows


def test_load_and_repair_commands(hitloom):
    requests_arg = "--requests @requests.parquet"
    topic_arg = "--topic @t"
    output_args = "--output @good --quarantine @bad"
    assert "1 rows accepted, 1" in hitloom(
        f"import-csv --records @salted_csv.parquet {output_args}"
    )
    assert "0 rows accepted, 2" in hitloom(f"validate {requests_arg} {output_args}")
    hitloom(f"generate --rows 3 --agents @agent_pool.parquet {topic_arg}")
    assert "0 messages" in hitloom(
        f"republish {requests_arg} {topic_arg} --target @repairs"
    )
    assert "2023-11-14" in hitloom(
        f"daily-counts {requests_arg} {topic_arg} --output @daily"
    )
    assert "none" in hitloom(f"daily-counts {requests_arg} {topic_arg} --output @daily")


def test_training_and_scoring(spark, tmp_path, hitloom):
    assert "accuracy" in hitloom("train --requests @requests.parquet --output @m")
    hitloom(
        "score --records @salted_csv.parquet --model @m/model --checkpoint @c --output @scores"
    )
    assert open_scores_table(spark, f"{tmp_path}/scores").read().count() == 1


def test_exports(spark, tmp_path, hitloom):
    input_args = "--agents @agent_pool.parquet --words @search_words.parquet"
    hitloom(f"export-salted {input_args} --rows 25 --output @salted")
    salted_df = read_csv_export(spark, f"{tmp_path}/salted")
    assert {row.user_agent for row in salted_df.collect()} == {None, "Chrome"}
    hitloom("export --requests @requests.parquet --output @plain")
    assert read_csv_export(spark, f"{tmp_path}/plain").count() == 2


def test_batch_counts_prints_all_rows_and_leaderboard_respects_show_limit(
    tmp_path, hitloom
):
    deliver(
        tmp_path / "t",
        [message(to_avro(Request(user_agent=f"bot {n}"))) for n in range(45)],
    )
    assert hitloom("batch-counts --topic @t --checkpoint @c1").count("bot ") == 45
    assert (
        hitloom("leaderboard --topic @t --checkpoint @c2 --show 30").count("bot ") == 30
    )


def test_jobs_on_stored_requests(spark, tmp_path, hitloom):
    requests_arg = "--requests @requests.parquet"
    assert LONG_AGENT in hitloom(
        f"end-to-end {requests_arg} --topic @t --checkpoint @c --output @board"
    )
    for _ in range(2):
        hitloom(
            f"publish {requests_arg} --topic @t --wire-format avro --checkpoint @published"
        )
    assert spark.read.parquet(f"{tmp_path}/t").count() == 4
    hitloom("compact-log --topic @t --output @compacted")
    assert spark.read.parquet(f"{tmp_path}/compacted").count() == 2
    assert "inserted" in hitloom("upsert --topic @t --output @latest --quarantine @bad")
    assert "ended_by" in hitloom("history --topic @t --output @history")
    assert "null|string" in hitloom("publish-schema --topic @t --file @request.avsc")
    assert "failed" not in hitloom("backfill --topic @t --output @loaded")
    assert "2024-03-14" in hitloom(f"archive {requests_arg} --output @archive")
    assert LONG_AGENT in hitloom("run --plan agent_leaderboard --data @")
