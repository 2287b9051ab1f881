"""A small synthetic test dataset with many ties, boundary values and malformed records."""

import random

from tests.plain_codecs import to_avro, to_csv, to_json
from tests.support import MIDNIGHT, Request, message

AGENTS = [
    *(
        None,
        "",
        " ",
        "null",
        "other",
        "Chrome",
        "chrome",
        "Chrome/069.1",
        "Chrome/x Chrome/7",
    ),
    *(
        "Firefox/61 Chrome/70 Opera/12",
        "Firefox/next",
        "Firefox/60",
        "Opera\u2029",
        "x\nChrome",
    ),
    *(
        "Opera/10\r\nHop",
        "Chrome/68\x85",
        'Kiosk "north", bay',
        "back\\slash\\",
        'nul\x00"l',
    ),
    *("café", "cafe\u0301", "\uff23hrome", "\U0001f40c snail", "long " * 1_300),
]
ORIGINS = [
    *(
        "http://shop.example/?q=1",
        "https://shop.example/?q=a+b",
        "http://s/?x=1&q=a%20b&q=2#f",
    ),
    *("", " http://padded ", "ftp://s/?q=%zz", "HTTP://s/?q="),
]
ADDRESSES = [
    "",
    "::1",
    "fe80::AB",
    "1:2",
    "256.1.1.1",
    "001.02.3.255",
    "1.2.3.4\n",
    "unknown",
]
EDGE_CASE_TIMESTAMPS = [
    -1801,
    -1800,
    -301,
    -1,
    0,
    1,
    299,
    300,
    4102444799,
    4102444800,
    2**62,
    -(2**62),
]
# Differences between these offsets fall on and next to every time threshold the jobs use.
TIME_OFFSETS = [
    0,
    1,
    299,
    300,
    301,
    600,
    899,
    900,
    1799,
    1800,
    3599,
    3600,
    86_399,
    86_400,
    86_401,
]
LATITUDES = [-89.0, 89.0, 89.5, -0.0, 0.0, -0.1, 0.3, 0.55, 999.0]
LONGITUDES = [-179.0, 179.0, -179.5, 0.0, -0.1, 0.25, 0.3]
PRICES = [0.0, -0.0, -3.5, 1e-300, 10.0, 90.0, 99.0, 270.0, 639.0, 1e7]


def make_edge_case_requests(size, seed):
    """Generate requests with some duplicates, skewed so that a third come from one gateway IP."""
    rng = random.Random(seed)

    def make_request(index):
        uuid = f"{seed:08x}-abcd-4000-8000-{index:012x}"
        typical_timestamp = (
            MIDNIGHT + rng.choice(TIME_OFFSETS) + rng.choice(TIME_OFFSETS)
        )
        return Request(
            rng.choice([uuid] * 8 + [uuid.upper(), uuid + "\n"]),
            rng.choice(ORIGINS),
            rng.choice(
                ["10.9.9.9", rng.choice(ADDRESSES), f"10.0.0.{rng.randrange(60)}"]
            ),
            rng.choice([None, rng.choice(AGENTS), f"rare {rng.randrange(90)}"]),
            rng.choice([typical_timestamp] * 5 + [rng.choice(EDGE_CASE_TIMESTAMPS)]),
            rng.choice(LATITUDES),
            rng.choice(LONGITUDES),
            rng.choice([rng.choice(PRICES), rng.random() * 100]),
        )

    requests = [make_request(index) for index in range(size)]
    return requests + rng.choices(requests, k=size // 10)


def make_edge_case_log(requests, encode, seed):
    """Generate messages in log order with drops, duplicates, updates, offset gaps and corrupt values."""
    rng = random.Random(seed)
    entries = []
    for request in rng.choices(requests, k=len(requests)):
        base_time = (
            request.timestamp
            if request.timestamp not in EDGE_CASE_TIMESTAMPS
            else MIDNIGHT
        )
        arrival = base_time + rng.choice(
            [0, 0, -1, 0.5, 300, 300.000001, -86_400, rng.choice(TIME_OFFSETS)]
        )
        if rng.random() < 0.15:
            request = request._replace(
                user_agent=rng.choice(AGENTS), price=rng.choice(PRICES)
            )
        value = encode(request)
        corrupt_values = [
            None,
            b"",
            value[:-1],
            value + b"x",
            to_json(request),
            to_avro(request),
        ]
        key = rng.choice([request.uuid.encode()] * 6 + [None, b"", b"relay"])
        entries.append(
            (arrival, rng.randrange(3), key, rng.choice([value] * 40 + corrupt_values))
        )

    offsets, log = [60, 0, 2**40], []
    for arrival, partition, key, value in sorted(entries, key=lambda entry: entry[:2]):
        offsets[partition] += rng.choice([1] * 8 + [2, 64, 129])
        log.append(message(value, arrival, key, partition, offsets[partition]))
    return log


def make_edge_case_tables():
    requests = make_edge_case_requests(600, seed=1)
    topic_only_requests = make_edge_case_requests(100, seed=2)
    header = ",".join(Request._fields)
    malformed_records = [
        "",
        header,
        'a,"b,c,d,1,1,1,1',
        "a,b,c,d,1,1,1, 1",
        "a,b,c,d,1,1,1",
    ]
    records = [*map(to_csv, make_edge_case_requests(200, seed=3)), *malformed_records]
    return {
        "requests": requests,
        "salted_requests": make_edge_case_requests(400, seed=4),
        "avro_topic": make_edge_case_log(
            requests[:300] + topic_only_requests, to_avro, seed=5
        ),
        "json_topic": make_edge_case_log(
            requests[:300] + topic_only_requests, to_json, seed=6
        ),
        "salted_csv": [
            (i, f"export-{i % 2}.csv", text) for i, text in enumerate(records)
        ],
        "agent_pool": list(enumerate(AGENTS[2:12] * 2)),
        "search_words": list(enumerate(["", "a b", "a b", "é&=#"])),
    }
