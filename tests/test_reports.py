"""Test reports on small inputs against hand-computed results, covering ties and thresholds."""

import pytest

from hitloom.plans import PLANS
from tests.plain_codecs import to_avro, to_json
from tests.support import MIDNIGHT, Request, assert_same_rows, message, write_dataset


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: PLANS[name](spark, write_dataset(tmp_path, **tables))


def test_client_profiles(report):
    agents = {
        "1": "a",
        "2": "a",
        "3": "B",
        "4": "B",
        "5": "",
        "6": None,
        "7": None,
        "8": None,
    }
    timestamps = [-1, 0, 86_399, 86_400] * 2
    requests = [
        Request(uuid, "", "x", agent, ts, price=1.5)
        for (uuid, agent), ts in zip(agents.items(), timestamps)
    ]
    requests += [requests[0], Request("9", ip="", timestamp=5, price=-2.0)]
    expected = [
        ("x", 8, -1, 86_400, 3, 12.0, 3, 3, "B"),
        ("", 1, 5, 5, 1, -2.0, 1, 0, None),
    ]
    assert_same_rows(report("client_profiles", requests=requests), expected)


def test_browser_traffic_rollup(report):
    opera = Request("1", "", "a", "Chrome Opera", -1, price=1.0)
    others = [
        Request("2", "", "", None, -86_400, price=-5.0),
        Request("3", "", "a", "Opera", 0),
    ]
    expected = [
        ("day_family", -86_400, "Opera", 2, 1, 2.0, 2 / 3),
        ("day_family", -86_400, "other", 1, 1, -5.0, 1 / 3),
        ("day_family", 0, "Opera", 1, 1, 10.0, 1.0),
        ("day", -86_400, None, 3, 2, -3.0, 0.75),
        ("day", 0, None, 1, 1, 10.0, 0.25),
        ("family", None, "Opera", 3, 1, 12.0, 0.75),
        ("family", None, "other", 1, 1, -5.0, 0.25),
        ("total", None, None, 4, 2, 7.0, 1.0),
    ]
    assert_same_rows(
        report("browser_traffic_rollup", requests=[opera, opera, *others]), expected
    )


def test_browser_version_share(report):
    agents = [
        "Chrome/069.1",
        "Chrome/x Chrome/7 Chrome/8",
        "Chrome/7",
        "Chrome/٣",
        "chrome/7",
    ]
    agents += ["Chrome/70 Opera", "Firefox/1\n", None]
    actual = report(
        "browser_version_share", requests=[Request(a or "", "", "", a) for a in agents]
    )
    expected = [
        (MIDNIGHT, "Chrome", "069", 1, 0.25),
        (MIDNIGHT, "Chrome", "7", 2, 0.5),
        (MIDNIGHT, "Chrome", None, 1, 0.25),
        (MIDNIGHT, "Opera", None, 1, 1.0),
    ]
    assert_same_rows(actual, expected)


def test_geo_grid_traffic(report):
    points = [
        ("Opera", -0.5, 0.0, 1.0),
        ("Firefox", -1.0, 0.99, 2.0),
        (None, -0.01, 0.5, 6.0),
        *[(None, 89.0, -179.0, 4.0)] * 2,
        ("Chrome", 89.0, -178.5, 1.0),
        ("Chrome", 89.01, 0.0, 1.0),
    ]
    requests = [
        Request(str(point), "", "", point[0], 0, *point[1:]) for point in points
    ]
    expected = [(-1, 0, 3, 3.0, "Firefox", 1), (89, -179, 3, 3.0, "other", 2)]
    assert_same_rows(report("geo_grid_traffic", requests=requests), expected)


def test_top_agents_per_hour(report):
    # The full-width letter sorts before the snail emoji in UTF-8, but after it in UTF-16.
    agents = ["z", "z", "\U0001f40c", "Ｃ", "", None, None, None]
    requests = [
        Request(str(i), "", "", agent, -1 - i) for i, agent in enumerate(agents)
    ]
    expected = [
        (-3_600, 1, "z", 2, 0.25),
        (-3_600, 2, "", 1, 0.125),
        (-3_600, 3, "Ｃ", 1, 0.125),
    ]
    actual = report("top_agents_per_hour", requests=[*requests, Request(timestamp=0)])
    assert_same_rows(actual, expected)


def test_mixed_format_leaderboard(report):
    def make_message(encode, uuid, agent, arrival_time, partition=0):
        return message(
            encode(Request(uuid, user_agent=agent)), arrival_time, partition=partition
        )

    avro = [
        make_message(to_avro, "1", "earlier", 0),
        make_message(to_json, "2", None, 0),
        message(None, 9, b"1"),
    ]
    avro += [
        make_message(to_avro, "3", "last", 0, 1),
        make_message(to_avro, "3", "", 0),
        make_message(to_avro, "4", "", 0),
    ]
    json = [
        make_message(to_avro, "1", "last", 0.000001),
        make_message(to_json, "2", "other topic", 0, 5),
    ]
    actual = report("mixed_format_leaderboard", avro_topic=avro, json_topic=json)
    assert_same_rows(actual, [("last", 2, 1), (None, 1, 2), ("", 1, 2)])


def test_reconcile_topics(report):
    json = [
        Request("same", price=1.0),
        Request("same", price=0.0),
        Request("not"),
        Request("json"),
    ]
    avro = [
        Request("same", price=-0.0),
        Request("not", user_agent="", price=1.0),
        Request("avro"),
    ]
    actual = report(
        "reconcile_topics",
        json_topic=[
            *map(message, map(to_json, json)),
            message(to_avro(Request("avro"))),
        ],
        avro_topic=[*map(message, map(to_avro, avro))],
    )
    expected = [
        ("same", 2, 1, "equal", None),
        ("not", 1, 1, "different", "user_agent,price"),
        ("json", 1, 0, "json_only", None),
        ("avro", 0, 1, "avro_only", None),
    ]
    assert_same_rows(actual, expected)


def test_payload_format_audit(report):
    avro = to_avro(Request("id"))
    json = to_json(Request("id"))
    log = [
        message(avro, 0, b"id"),
        message(avro, 3_599.9, b"ID"),
        message(json, 0, None),
    ]
    log += [message(None, 0), message(b"", 0), message(b"junk", 3_600)]
    expected = [
        ("avro", 0, "avro", 2, 2 * len(avro), 1),
        ("avro", 0, "json", 1, len(json), 1),
        ("avro", 0, "missing", 1, 0, 0),
        ("avro", 0, "empty", 1, 0, 0),
        ("avro", 3_600, "unreadable", 1, 4, 0),
        ("json", 0, "json", 1, len(json), 0),
    ]
    actual = report(
        "payload_format_audit", avro_topic=log, json_topic=[message(json, 0, b"id")]
    )
    assert_same_rows(actual, expected)


def test_topic_partition_health(report):
    log = [message(b"ab", offset=offset) for offset in (200, 62, 63, 64, 66, 127, 128)]
    log.append(message(None, partition=1, offset=9))
    actual = report("topic_partition_health", json_topic=log)
    expected = [
        ("json", 0, 7, 0.875, 14, 62, 200, 3, 132),
        ("json", 1, 1, 0.125, 0, 9, 9, 0, 0),
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("hour", "messages", "state"),
    [
        (12, 0, "silent"),
        (11, 0, "normal"),
        (39, 10, "spike"),
        (40, 10, "normal"),
        (1, 9, "normal"),
    ],
)
def test_traffic_spikes_and_silences(report, hour, messages, state):
    arrival_times = [0] * hour + [3_899.9] * messages + [3_900]
    actual = report(
        "traffic_spikes_and_silences",
        json_topic=[message(None, ts) for ts in arrival_times],
    )
    warmup_rows = [(300 * i, 0 if i else hour, None, "warmup") for i in range(12)]
    classified_rows = [(3_600, messages, hour, state), (3_900, 1, messages, "normal")]
    assert_same_rows(actual, warmup_rows + classified_rows)


def test_redelivery_profile(report):
    deliveries = [(Request("once"), 0), (Request("same"), 0.9), (Request("same"), 7)]
    deliveries += [(Request("fixed"), 1), (Request("fixed", user_agent=""), 3)]
    actual = report(
        "resend_profile",
        avro_topic=[message(to_avro(request), ts) for request, ts in deliveries],
    )
    assert_same_rows(actual, [("avro", 1, 1, 0, 0), ("avro", 2, 2, 1, 7)])


def test_fill_missing_agents(report):
    # 28,800 is the boundary between two time blocks.
    known_agents = [
        ("b", 28_000, "x"),
        ("a", 28_000, ""),
        ("c", 29_600, "z"),
        ("d", 2**63 - 1, "y"),
    ]
    expected_fills = {
        26_200: (None, "unknown", None),
        26_201: ("", "filled", "a"),
        28_000: ("", "filled", "a"),
        28_800: ("", "filled", "a"),
        28_801: ("z", "filled", "c"),
        31_399: ("z", "filled", "c"),
        31_400: (None, "unknown", None),
        2**63 - 9: ("y", "filled", "d"),
        -(2**63): (None, "unknown", None),
    }
    requests = [Request(uuid, "", "", agent, ts) for uuid, ts, agent in known_agents]
    requests += [Request(str(ts), "", "", None, ts) for ts in expected_fills] * 2
    expected = [
        (uuid, "", ts, agent, "stated", None) for uuid, ts, agent in known_agents
    ]
    expected += [(str(ts), "", ts, *fill) for ts, fill in expected_fills.items()]
    assert_same_rows(report("fill_missing_agents", requests=requests), expected)


def test_client_retention_cohorts(report):
    visits = [
        ("a", 1),
        ("b", 86_399),
        ("a", 172_800),
        ("a", 172_801),
        ("c", 0),
        ("c", 86_400),
    ]
    requests = [Request(str(ts), ip=ip, timestamp=ts) for ip, ts in visits] * 2
    expected = [
        (0, 0, 2, 2, 1.0, 2, 20.0),
        (0, 2, 2, 1, 0.5, 2, 20.0),
        (86_400, 0, 1, 1, 1.0, 1, 10.0),
    ]
    assert_same_rows(report("client_retention_cohorts", requests=requests), expected)
