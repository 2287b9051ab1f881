"""Test batch jobs for idempotency and failure recovery."""

import json

import pytest

from hitloom.intake import IngestPolicy, quarantine_table
from hitloom.jobs import archive, load, summaries, upsert, versions, writer_schema
from hitloom.jobs.publish import find_missing_requests, republish_missing_requests
from hitloom.jobs.warehouse import DIMENSIONS, Warehouse
from hitloom.sources.topics import FileTopic
from tests.odd_data import make_edge_case_log, make_edge_case_requests
from tests.plain_codecs import to_avro, to_csv, to_json
from tests.support import (
    MIDNIGHT,
    Crash,
    Request,
    assert_same_rows,
    fail_before_commit_marker,
    fail_on_move_to,
    make_df,
    make_log_df,
    message,
    make_requests_df,
    collect_tuples,
)

NEXT_MIDNIGHT = MIDNIGHT + 86_400


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    path = f"{tmp_path}/table"
    policy = IngestPolicy("avro", f"{tmp_path}/bad")
    existing = [
        Request("kept"),
        Request("resent"),
        Request("fixed", user_agent="Opera"),
    ]
    incoming = [
        Request("resent"),
        Request("fixed", price=1.0),
        Request("fixed"),
        Request("new"),
    ]
    log_df = make_log_df(
        spark, [*(message(to_avro(request)) for request in incoming), message(b"junk")]
    )
    upsert.init_request_table(make_requests_df(spark, existing * 2), path)

    with fail_before_commit_marker(path), pytest.raises(Crash):
        upsert.upsert_messages(log_df, policy, path)
    assert_same_rows(
        upsert.request_table(spark, path).read().select(*Request._fields), existing
    )

    outcomes = {
        "kept": "unchanged",
        "resent": "unchanged",
        "fixed": "updated",
        "new": "inserted",
    }
    expected = [(*Request(uuid), outcome) for uuid, outcome in outcomes.items()]
    assert_same_rows(upsert.upsert_messages(log_df, policy, path), expected)
    unchanged = [(*Request(uuid), "unchanged") for uuid in outcomes]
    assert_same_rows(upsert.upsert_messages(log_df, policy, path), unchanged)
    quarantined_df = quarantine_table(spark, policy.quarantine).read()
    assert collect_tuples(quarantined_df.select("value")) == [(b"junk",)]


def test_incremental_merge_is_idempotent(spark, tmp_path):
    increments = {
        "late": make_df(
            spark, batch_start=[600, 900], user_agent=[None, ""], count=[3, 4]
        ),
        "early": make_df(
            spark, batch_start=[0, 300], user_agent=["a", None], count=[1, 2]
        ),
    }
    for name in ("late", "early", "late"):
        summaries.merge_instalment(increments[name], str(tmp_path), name)
    totals_df = summaries.agent_totals_table(spark, str(tmp_path)).read()
    assert_same_rows(totals_df, [(None, 5, 2, 600), ("", 4, 1, 900), ("a", 1, 1, 0)])


def test_refresh_rewrites_only_days_with_new_requests_and_recovers_from_failure(
    spark, tmp_path
):
    requests_df = make_requests_df(
        spark, [Request("a"), Request("b", timestamp=NEXT_MIDNIGHT)]
    )
    incoming = [
        Request("a", timestamp=NEXT_MIDNIGHT),
        Request("late"),
        Request("late", timestamp=NEXT_MIDNIGHT),
    ]
    log_df = make_log_df(spark, [message(to_json(request)) for request in incoming])

    def open_daily_counts():
        return summaries.DailyAgentCounts(spark, str(tmp_path))

    open_daily_counts().start(requests_df)
    unchanged_files = {
        path for path in open_daily_counts().read().inputFiles() if "2024-03-15" in path
    }
    with fail_before_commit_marker(f"{tmp_path}/counts"), pytest.raises(Crash):
        open_daily_counts().refresh(requests_df, log_df, "json")

    assert open_daily_counts().refresh(requests_df, log_df, "json") == ["2024-03-14"]
    assert open_daily_counts().refresh(requests_df, log_df, "json") == []
    assert_same_rows(
        open_daily_counts().read(),
        [(MIDNIGHT, None, 2, 1), (NEXT_MIDNIGHT, None, 1, 0)],
    )
    assert unchanged_files and unchanged_files < set(
        open_daily_counts().read().inputFiles()
    )


def test_archive_overwrites_only_partitions_present_in_input(spark, tmp_path):
    initial_requests = [
        Request("a"),
        Request("b", timestamp=NEXT_MIDNIGHT),
        Request("c", timestamp=-1),
    ]
    archive.archive_requests(make_requests_df(spark, initial_requests), str(tmp_path))
    manifest_df = archive.archive_requests(
        make_requests_df(spark, [Request("d")] * 2), str(tmp_path)
    )

    assert collect_tuples(manifest_df) == [("2024-03-14", 2, 1, MIDNIGHT, MIDNIGHT)]
    archived_df = spark.read.parquet(str(tmp_path))
    expected = [("d", "2024-03-14"), ("b", "2024-03-15"), ("c", "undated")]
    assert_same_rows(archived_df.select("uuid", "event_day"), expected)


def test_compaction_preserves_message_metadata_and_is_idempotent(spark, tmp_path):
    log_df = make_log_df(
        spark, make_edge_case_log(make_edge_case_requests(200, seed=1), to_json, seed=2)
    )
    compacted = FileTopic(f"{tmp_path}/once")
    recompacted = FileTopic(f"{tmp_path}/twice")
    archive.compact_log(log_df, compacted.path)
    archive.compact_log(compacted.read(spark), recompacted.path)
    assert (
        set(collect_tuples(recompacted.read(spark)))
        == set(collect_tuples(compacted.read(spark)))
        < set(collect_tuples(log_df))
    )


def test_republish_leaves_no_missing_requests(spark, tmp_path):
    request_before_log_start = Request("early", timestamp=MIDNIGHT - 1)
    requests_df = make_requests_df(
        spark, [*map(Request, "aabc"), request_before_log_start]
    )
    delivered = message(to_json(Request("b")), MIDNIGHT + 0.5)
    log_df = make_log_df(spark, [delivered, message(None, key=b"c")])
    repair_topic = FileTopic(str(tmp_path))
    assert republish_missing_requests(requests_df, log_df, repair_topic).messages == 2
    assert (
        collect_tuples(
            find_missing_requests(
                requests_df, log_df.union(repair_topic.read(spark)), "json"
            )
        )
        == []
    )


def test_strict_backfill_loads_valid_batches_exactly_once(spark, tmp_path):
    values = [(to_avro(Request("a")), 0), (None, 299), (to_avro(Request("b")), 300)]
    log_df = make_log_df(
        spark,
        [message(value, MIDNIGHT + offset, offset=offset) for value, offset in values],
    )
    for _ in range(2):
        report_df = load.backfill_valid_batches(log_df, str(tmp_path))
    expected = [
        (MIDNIGHT, 2, "failed", 0, 0, 299),
        (MIDNIGHT + 300, 1, "loaded", 1, None, None),
    ]
    assert_same_rows(report_df, expected)
    loaded_df = spark.read.parquet(str(tmp_path))
    assert collect_tuples(loaded_df) == [(MIDNIGHT + 300, *Request("b"))]


def test_union_of_valid_and_rejected_requests_equals_input(spark, tmp_path):
    requests = [*make_edge_case_requests(300, seed=1), Request(price=None)]
    output_paths = f"{tmp_path}/clean", f"{tmp_path}/rejected"
    for _ in range(2):
        load.split_by_validity(make_requests_df(spark, requests), *output_paths)
    valid_df, rejected_df = map(spark.read.parquet, output_paths)
    assert not valid_df.isEmpty()
    assert_same_rows(
        valid_df.union(rejected_df.filter("size(rules) > 0").drop("rules")), requests
    )


def test_misrouted_messages_are_recovered_exactly_once(spark, tmp_path):
    rejected_messages = [
        message(to_json(Request("a"))),
        message(b"junk"),
        message(to_json(Request("b"))),
    ]
    load.recover_misrouted(make_log_df(spark, rejected_messages[:2]), str(tmp_path))
    table = load.recover_misrouted(make_log_df(spark, rejected_messages), str(tmp_path))
    assert_same_rows(table.read().select("uuid"), [("a",), ("b",)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), collect_tuples(table.read()))


def test_csv_import_overwrites_previous_import(spark, tmp_path):
    output_paths = f"{tmp_path}/imported", f"{tmp_path}/broken"
    for record_ids in ([1, 2], [3, 4]):
        csv_lines = [to_csv(Request()), "cut,short"]
        records_df = make_df(
            spark, record_id=record_ids, file_name=["a", "b"], csv_text=csv_lines
        )
        load.import_csv_records(records_df, *output_paths)
    actual = [
        collect_tuples(spark.read.parquet(path).select("record_id"))
        for path in output_paths
    ]
    assert actual == [[(3,)], [(4,)]]


@pytest.mark.parametrize("block_events", [1, 3])
def test_version_history_is_independent_of_block_boundaries(
    spark, tmp_path, block_events
):
    old = Request("a")
    new = Request("a", user_agent="")
    values = [None, old, old, new, new, new, None, None, new, old, old]
    messages = [
        message(v and to_avro(v), i, key=b"a", offset=i) for i, v in enumerate(values)
    ]
    messages += [
        message(b"junk", 4, key=b"a"),
        message(to_avro(Request("b")), 1, key=b"a"),
    ]
    versions.write_history(
        make_log_df(spark, messages), "avro", str(tmp_path), block_events
    )
    expected = [
        (*old, 1, 1_000_000, 3_000_000, "correction"),
        (*new, 2, 3_000_000, 6_000_000, "deletion"),
        (*new, 3, 8_000_000, 9_000_000, "correction"),
        (*old, 4, 9_000_000, None, None),
        (*Request("b"), 1, 1_000_000, None, None),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)


@pytest.mark.usefixtures("too_large_to_broadcast")
def test_surrogate_keys_are_stable_across_incremental_failed_and_repeated_loads(
    spark, tmp_path
):
    path = f"{tmp_path}/star"
    policy = IngestPolicy("json", f"{tmp_path}/bad")
    existing = [Request("a"), Request("b", user_agent=""), Request("c", ip="")]
    incoming = [Request("d", user_agent="new"), Request("e", origin="new")]
    duplicates = [Request("a", ip="unused"), Request("d", ip="unused")]
    log_df = make_log_df(
        spark, map(message, [*map(to_json, incoming + duplicates), b"junk"])
    )

    Warehouse(spark, path).load_requests(make_requests_df(spark, existing * 2), 1)
    initial_facts = set(collect_tuples(Warehouse(spark, path).read()))
    for table in ("origins", "facts"):
        with fail_on_move_to(f"{path}/{table}/part-"), pytest.raises(Crash):
            Warehouse(spark, path).load_messages(log_df, policy, 2)
    warehouse = Warehouse(spark, path)
    for _ in range(2):
        warehouse.load_messages(log_df, policy, 2)

    facts = warehouse.read().collect()
    assert initial_facts < set(map(tuple, facts))
    assert sorted(fact[:9] for fact in facts) == [
        (*r, 1 + (r in incoming)) for r in existing + incoming
    ]
    for name, column in DIMENSIONS.items():
        referenced_rows = {(fact[f"{name}_key"], fact[column]) for fact in facts}
        assert_same_rows(warehouse.dimensions[name].read(), referenced_rows)
        assert_same_rows(spark.read.parquet(f"{path}/{name}s"), referenced_rows)
        assert (
            len(referenced_rows)
            == len(dict(referenced_rows))
            == len({value for _, value in referenced_rows})
        )
    assert spark.read.parquet(f"{path}/facts").count() == len(facts)
    assert quarantine_table(spark, policy.quarantine).read().count() == 1

    warehouse.dimensions["client"].append(warehouse.dimensions["client"].read())
    with pytest.raises(RuntimeError, match="client key"):
        warehouse.check(warehouse.facts.read())


def test_publishes_schema_and_measures_field_sizes_on_the_wire(spark, tmp_path):
    path = tmp_path / "request.avsc"
    for _ in range(2):
        writer_schema.publish_schema(spark, str(path))
    assert json.loads(path.read_text())["name"] == "Request"

    canonical = to_avro(Request("ab", "x" * 64, "", None, 63))
    # The first length prefix is padded to two bytes, which is valid although no encoder here does it.
    padded = b"\x84\x00" + to_avro(Request("ab", "é", "i", "", 64))[1:]
    log_df = make_log_df(spark, map(message, [canonical, padded, canonical[:-1], None]))
    assert collect_tuples(writer_schema.compute_field_usage(log_df, str(path))) == [
        (1, "uuid", "uuid", "string", 2, 3 + 4),
        (2, "origin", "origin", "string", 2, 66 + 3),
        (3, "ip", "ip", "string", 2, 1 + 2),
        (4, "userAgent", "user_agent", "null|string", 1, 1 + 2),
        (5, "timestamp", "timestamp", "long", 2, 1 + 2),
        (6, "latitude", "latitude", "double", 2, 16),
        (7, "longitude", "longitude", "double", 2, 16),
        (8, "price", "price", "double", 2, 16),
    ]
    empty_log_usage_df = writer_schema.compute_field_usage(
        make_log_df(spark, []), str(path)
    )
    assert (
        collect_tuples(empty_log_usage_df.select("present", "encoded_bytes"))
        == [(0, 0)] * 8
    )
