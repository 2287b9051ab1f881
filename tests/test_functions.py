import itertools
import re
import uuid
from urllib.parse import unquote_to_bytes

import numpy as np
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family, major_version
from hitloom.functions.draws import KeyedRandom
from hitloom.functions.epochs import bucket_number, event_day, floor_to_multiple
from hitloom.functions.urls import search_term, search_url
from hitloom.operators.salting import normalize_browser
from tests.support import make_df, collect_tuples


def reference_search_term(url):
    params = url.partition("#")[0].partition("?")[2].split("&")
    term = next((param[2:] for param in params if param.startswith("q=")), None)
    if term is None or re.search("%(?![0-9a-fA-F]{2})", term):
        return None
    return unquote_to_bytes(term.replace("+", " ")).decode(errors="replace")


def test_browser_detection_follows_precedence_and_requires_single_line(spark):
    recognized = {
        "Opera/9.80 Presto": ("Opera", "9"),
        "Firefox/3 Chrome/04.1 Opera": ("Opera", None),
        "Firefox/3 Chrome/x NightChrome/04.1": ("Chrome", "04"),
        "Gecko\tFirefox/54.0": ("Firefox", "54"),
    }
    unrecognized = [
        None,
        "",
        "chrome",
        "MSIE 9.0",
        *(f"Chrome{newline}" for newline in "\n\r\x85\u2028\u2029"),
    ]
    agents_df = make_df(spark, user_agent=[*recognized, *unrecognized])
    families_df = agents_df.select("*", browser_family())

    actual = collect_tuples(
        families_df.select(
            "family", major_version(F.col("user_agent"), F.col("family"))
        )
    )
    assert actual == [*recognized.values(), *[("other", None)] * len(unrecognized)]
    normalized = [
        agent for (agent,) in normalize_browser(normalize_browser(agents_df)).collect()
    ]
    assert normalized == [*(name for name, _ in recognized.values()), *unrecognized]


def test_bucketing_floors_positive_and_negative_values(spark):
    timestamps = [-301, -300, -1, 0, 299, 300, 2**63 - 1, -(2**62)]
    buckets_df = make_df(spark, at=timestamps).select(
        floor_to_multiple("at", 300), bucket_number(F.col("at"), 300)
    )
    assert collect_tuples(buckets_df) == [
        (ts // 300 * 300, ts // 300) for ts in timestamps
    ]


def test_event_day_is_utc_date_or_undated_when_out_of_range(spark):
    expected = {
        0: "undated",
        1: "1970-01-01",
        86_399: "1970-01-01",
        4_102_444_799: "2099-12-31",
        4_102_444_800: "undated",
        2**63 - 1: "undated",
    }
    assert (
        dict(
            make_df(spark, at=list(expected))
            .select("at", event_day(F.col("at")))
            .collect()
        )
        == expected
    )


def test_search_term_matches_reference_parser(spark):
    tokens = [
        "?",
        "&",
        "#",
        "q=",
        "Q=",
        "=",
        "a\n",
        "+",
        "%",
        "%2B",
        "%C3",
        "%A9",
        "%ED%A0",
        "é",
    ]
    suffixes = ["".join(parts) for parts in itertools.product(tokens, repeat=4)]
    urls = [
        prefix + suffix
        for prefix in ("", "http://s/?", "http://s/?q=")
        for suffix in suffixes
    ]
    urls.append("http://s/?" + "x=1&" * 100_000 + "q=" + "%C3%A9" * 100_000)
    actual = (
        make_df(spark, url=urls)
        .select(search_term(F.col("url")))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert dict(zip(urls, actual)) == {url: reference_search_term(url) for url in urls}


def test_search_term_round_trips_through_search_url(spark):
    words = ["a b", "a+b", "100%", "x&q=y#z", "灯篭", "?"]
    terms_df = make_df(spark, word=words).select(
        search_term(search_url("shop.example", F.col("word")))
    )
    assert [term for (term,) in terms_df.collect()] == words


def test_keyed_random_values_are_uniform_and_independent(spark):
    num_rows, key = 50_000, F.col("id")
    base_rng = KeyedRandom(1, key)
    reseeded_rng = KeyedRandom(2, key)
    next_key_rng = KeyedRandom(1, key + 1)
    random_cols = [
        base_rng.unit("a"),
        base_rng.unit("b"),
        reseeded_rng.unit("a"),
        next_key_rng.unit("a"),
    ]
    values = (
        spark.range(num_rows)
        .select(*random_cols)
        .toDF(*"abcd")
        .toArrow()
        .to_pandas()
        .to_numpy()
    )

    assert 0 <= values.min() and values.max() < 1
    for other in values.T[1:]:
        bin_counts = np.histogram2d(values[:, 0], other, bins=5)[0]
        assert np.abs(bin_counts - num_rows / 25).max() < 5 * np.sqrt(num_rows / 25)


def test_generated_uuids_are_unique_and_version_4(spark):
    uuids_df = spark.range(5_000).select(KeyedRandom(1, F.col("id")).uuid4("uuid"))
    uuids = [value for (value,) in uuids_df.collect()]
    assert len(set(uuids)) == len(uuids)
    assert all(str(uuid.UUID(value, version=4)) == value for value in uuids)
