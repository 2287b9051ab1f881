"""Test each plan against its equivalent DuckDB SQL, or a plain Python reference if it has none."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from hitloom.plans import PLANS, get_equivalent_sql
from hitloom.plans.shared_sql import FAMILY
from hitloom.plans.traffic import BROWSER_TRAFFIC_ROLLUP_SQL
from tests.odd_data import make_edge_case_tables
from tests.plain_codecs import from_avro, from_json, to_avro
from tests.support import (
    Request,
    assert_same_rows,
    collect_tuples,
    run_sql,
    read_stored_rows,
    write_dataset,
)
from tests.test_functions import reference_search_term

WITH_SQL = [name for name, plan in PLANS.items() if get_equivalent_sql(plan)]
FIXED_SIZE_PLANS = {"salted_dataset_export", "publish_avro_schema"}


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_dataset(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_equivalent_sql(spark, data_dir, name):
    actual = PLANS[name](spark, data_dir)
    columns, expected = run_sql(data_dir, get_equivalent_sql(PLANS[name]))
    assert actual.columns == columns
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name", [name for name in PLANS if name not in FIXED_SIZE_PLANS]
)
def test_plan_returns_no_rows_for_empty_input(spark, tmp_path, name):
    assert collect_tuples(PLANS[name](spark, write_dataset(tmp_path))) == []


def test_leaderboard_is_sorted_by_position(spark, data_dir):
    positions = [
        row.position for row in PLANS["agent_leaderboard"](spark, data_dir).collect()
    ]
    assert positions == list(range(1, len(positions) + 1))


def test_streaming_leaderboard_is_sorted_by_count_descending(spark, data_dir):
    counts = [
        row["count"]
        for row in PLANS["agent_leaderboard_stream"](spark, data_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


def test_warehouse_keeps_first_loaded_version_of_each_request(spark, data_dir):
    expected = {
        row["uuid"]: (*Request(**row), 1)
        for row in read_stored_rows(data_dir, "requests")
    }
    log = read_stored_rows(data_dir, "json_topic")
    for row in sorted(
        log, key=lambda row: (row["timestamp"], row["partition"], row["offset"])
    ):
        if request := from_json(row["value"]):
            expected.setdefault(request.uuid, (*request, 2))
    facts = PLANS["load_request_warehouse"](spark, data_dir)
    assert_same_rows(facts.select(*Request._fields, "load_no"), expected.values())


def test_avro_field_sizes_sum_to_total_valid_payload_size(spark, data_dir):
    payloads = [row["value"] for row in read_stored_rows(data_dir, "avro_topic")]
    fields = PLANS["publish_avro_schema"](spark, data_dir).collect()
    assert sum(field.encoded_bytes for field in fields) == sum(
        map(len, filter(from_avro, payloads))
    )


def test_related_searches_match_brute_force_jaccard_similarity(spark, data_dir):
    ips_by_term, expected = defaultdict(set), []
    for row in read_stored_rows(data_dir, "salted_requests"):
        if term := reference_search_term(row["origin"]):
            ips_by_term[term].add(row["ip"])
    for term, ips in ips_by_term.items():
        ranked = sorted(
            (
                -len(ips & other_ips) / len(ips | other_ips),
                other_term.encode(),
                len(ips & other_ips),
            )
            for other_term, other_ips in ips_by_term.items()
            if other_term != term and len(ips & other_ips) >= 2
        )
        for position, (neg_jaccard, other_term, shared_count) in enumerate(
            ranked[:5], start=1
        ):
            expected.append(
                (term, position, other_term.decode(), shared_count, -neg_jaccard)
            )
    assert expected
    assert_same_rows(PLANS["related_searches"](spark, data_dir), expected)


def test_published_json_matches_stored_requests(spark, data_dir):
    published = collect_tuples(PLANS["publish_requests_json"](spark, data_dir))
    stored = Counter(Request(**row) for row in read_stored_rows(data_dir, "requests"))
    assert Counter(row[2:] for row in published) == stored
    for key, value, *request in published:
        assert key == request[0]
        assert from_json(value.encode()) == tuple(request)


def test_published_avro_matches_reference_encoding(spark, data_dir):
    stored = [Request(**row) for row in read_stored_rows(data_dir, "requests")]
    expected = [(request.uuid, to_avro(request).hex()) for request in stored]
    assert_same_rows(PLANS["publish_requests_avro"](spark, data_dir), expected)


def test_bridge_re_encodes_every_valid_message(spark, data_dir):
    expected = [
        (row["partition"], row["offset"], request.uuid, to_avro(request).hex())
        for row in read_stored_rows(data_dir, "json_topic")
        if (request := from_json(row["value"]))
    ]
    assert_same_rows(PLANS["bridge_json_to_avro"](spark, data_dir), expected)


def test_text_dump_includes_every_message(spark, data_dir):
    def decode_and_check_utf8(value):
        text = None if value is None else value.decode(errors="replace")
        return text, None if value is None else text.encode() == value

    log = read_stored_rows(data_dir, "json_topic")
    expected = [
        (row["partition"], row["offset"], *decode_and_check_utf8(row["value"]))
        for row in log
    ]
    assert_same_rows(PLANS["topic_text_dump"](spark, data_dir), expected)


def test_error_reasons_cover_every_invalid_message(spark, data_dir):
    reasons = PLANS["invalid_message_reasons"](spark, data_dir).collect()
    for source, decode in {"avro": from_avro, "json": from_json}.items():
        invalid = [
            m
            for m in read_stored_rows(data_dir, f"{source}_topic")
            if not decode(m["value"])
        ]
        rows_by_error = {row.error: row for row in reasons if row.source == source}
        assert sum(row.messages for row in rows_by_error.values()) == len(invalid)
        empty_messages = [
            (m["timestamp"], m["partition"], m["offset"])
            for m in invalid
            if m["value"] == b""
        ]
        time_range = [int(agg(empty_messages)[0].timestamp()) for agg in (min, max)]
        assert rows_by_error["empty"][2:] == (
            len(empty_messages),
            *time_range,
            *min(empty_messages)[1:],
        )


def test_search_term_leaderboard_matches_reference(spark, data_dir):
    rows_by_term = defaultdict(list)
    for row in read_stored_rows(data_dir, "salted_requests"):
        rows_by_term[reference_search_term(row["origin"])].append(row)
    expected = [
        (
            term,
            len(rows),
            len({row["ip"] for row in rows}),
            sum(row["price"] for row in rows) / len(rows),
            1
            + sum(len(other_rows) > len(rows) for other_rows in rows_by_term.values()),
        )
        for term, rows in rows_by_term.items()
    ]
    assert_same_rows(PLANS["search_term_leaderboard"](spark, data_dir), expected)


def test_approx_distinct_clients_are_within_tolerance(spark, data_dir):
    _, exact = run_sql(data_dir, BROWSER_TRAFFIC_ROLLUP_SQL)
    exact = {row[:3]: row[3:5] for row in exact if row[0] != "day"}
    actual = {
        row[:3]: row[3:]
        for row in collect_tuples(PLANS["approx_distinct_clients"](spark, data_dir))
    }
    assert actual.keys() == exact.keys()
    for group, (request_count, client_count) in exact.items():
        assert actual[group] == (
            request_count,
            pytest.approx(client_count, rel=0.05, abs=2),
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    query = (
        f"SELECT {FAMILY}, list(price ORDER BY price) FROM salted_requests GROUP BY ALL"
    )
    prices = dict(run_sql(data_dir, query)[1])
    actual = collect_tuples(PLANS["approx_price_quantiles"](spark, data_dir))
    assert len(actual) == 6 * len(prices)
    for family, percent, size, price in actual:
        assert size == len(prices[family])
        assert bisect_left(prices[family], price) <= (percent / 100 + 0.002) * size + 1
        assert bisect_right(prices[family], price) >= (percent / 100 - 0.002) * size - 1
