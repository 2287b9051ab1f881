"""Test that generated and salted requests are deterministic and have the expected distributions."""

import ipaddress
from urllib.parse import unquote_plus

import numpy as np
import pytest

from hitloom.jobs.generate import (
    GeneratorConfig,
    generate_requests,
    generate_salted_requests,
)
from hitloom.operators.salting import with_salted_latitude, with_salted_price
from hitloom.plans import producing
from tests.odd_data import make_edge_case_requests
from tests.support import make_df, make_requests_df, collect_tuples, read_stored_rows

# Per browser family: (min price, exclusive max price, min latitude, max latitude).
BROWSER_FAMILY_RANGES = {
    "Opera": (270, 639, -45, 50),
    "Chrome": (180, 459, -20, 10),
    "Firefox": (90, 279, -20, 70),
    "other": (0, 99, -89, 89),
}
SEARCH_URL_PREFIX = "http://shop.example/?q="


def assert_mean_close(values, expected):
    values = np.asarray(values, float)
    assert abs(values.mean() - expected) <= 5 * values.std() / np.sqrt(len(values))


def assert_uniform(values, low, high):
    assert low <= values.min() and values.max() <= high
    for quarter in range(4):
        assert_mean_close((values - low) // ((high - low) / 4) == quarter, 0.25)


def assert_skewed(values, low, high):
    assert low <= values.min() and values.max() < high
    assert_mean_close(values, low + (high - low) / 4)
    half_range = (high - low) / 2
    prob_below_midpoint = np.mean(
        [half_range / max(factor, half_range) for factor in range(high - low + 1)]
    )
    assert_mean_close(values < low + half_range, prob_below_midpoint)


def test_unsalted_requests_have_expected_distributions(spark, sample_dir):
    requests_pdf = (
        producing.generate_and_publish_requests(spark, sample_dir).toArrow().to_pandas()
    )
    num_rows = len(read_stored_rows(sample_dir, "requests"))
    agent_pool = {
        row["user_agent"] for row in read_stored_rows(sample_dir, "agent_pool")
    }

    assert sorted(requests_pdf.timestamp) == list(
        range(1_700_000_000, 1_700_000_000 + num_rows)
    )
    assert requests_pdf.uuid.is_unique and requests_pdf.msg_key.equals(
        requests_pdf.uuid
    )
    assert set(requests_pdf.origin) == {
        f"{SEARCH_URL_PREFIX}{number}" for number in range(32)
    }
    assert set(requests_pdf.user_agent.dropna()) <= agent_pool
    assert_mean_close(requests_pdf.user_agent.isna(), 0.5)
    assert_uniform(
        requests_pdf.ip.map(lambda ip: int(ipaddress.IPv4Address(ip))), 0, 2**32
    )
    assert_uniform(requests_pdf.latitude, -89, 89)
    assert_uniform(requests_pdf.longitude, -179, 179)
    assert_skewed(requests_pdf.price, 0, 39)
    assert_mean_close(requests_pdf.price == 0, 1 / 40)


@pytest.mark.parametrize(
    "exported", [True, False], ids=["exported", "as many as stored"]
)
def test_salted_requests_have_expected_distributions(spark, sample_dir, exported):
    plan = (
        producing.salted_dataset_export
        if exported
        else producing.generate_salted_requests
    )
    requests_pdf = plan(spark, sample_dir).toArrow().to_pandas()
    num_rows = (
        100_000 if exported else len(read_stored_rows(sample_dir, "salted_requests"))
    )
    words = {row["word"] for row in read_stored_rows(sample_dir, "search_words")}

    assert (
        len(requests_pdf)
        == requests_pdf.uuid.nunique()
        == requests_pdf.timestamp.nunique()
        == num_rows
    )
    search_terms = {
        unquote_plus(url.removeprefix(SEARCH_URL_PREFIX)) for url in requests_pdf.origin
    }
    # Only the export is large enough to sample every word.
    assert search_terms == words - {""} if exported else search_terms <= words - {""}
    assert_mean_close(requests_pdf.user_agent.isna(), 0.5)
    families = requests_pdf.user_agent.where(
        requests_pdf.user_agent.isin(BROWSER_FAMILY_RANGES), "other"
    )
    for family, rows in requests_pdf.groupby(families):
        assert_skewed(rows.price, *BROWSER_FAMILY_RANGES[family][:2])
        assert_uniform(rows.latitude, *BROWSER_FAMILY_RANGES[family][2:])
        assert abs(rows.price.corr(rows.latitude)) < 5 / np.sqrt(len(rows))


def test_salting_stored_requests_applies_family_ranges(spark, sample_dir):
    prices = producing.salt_prices(spark, sample_dir).distinct().toArrow().to_pandas()
    latitudes = (
        producing.salt_latitudes(spark, sample_dir).distinct().toArrow().to_pandas()
    )
    assert prices.uuid.is_unique and latitudes.uuid.is_unique
    for family, bounds in BROWSER_FAMILY_RANGES.items():
        assert_skewed(prices.price[prices.family == family], *bounds[:2])
        assert_uniform(latitudes.latitude[latitudes.family == family], *bounds[2:])


def test_salting_depends_on_seed_but_not_partitioning(spark):
    def collect_salted(df, seed):
        return set(
            collect_tuples(with_salted_latitude(with_salted_price(df, seed), seed))
        )

    requests_df = make_requests_df(spark, make_edge_case_requests(200, seed=1))
    assert collect_salted(requests_df.coalesce(1), 1) == collect_salted(
        requests_df.repartition(7), 1
    )
    assert not collect_salted(requests_df, 1) & collect_salted(requests_df, 2)


def test_larger_dataset_extends_smaller_dataset_with_same_seed(spark):
    def generate_rows(num_rows, agents, seed=7):
        config = GeneratorConfig(
            num_rows, seed, host="other.example", start=5, per_second=10
        )
        return set(
            collect_tuples(generate_requests(config, make_df(spark, user_agent=agents)))
        )

    small_dataset = generate_rows(30, ["a", "b", "c"])
    assert small_dataset < generate_rows(101, ["c", "a", "b"])
    assert not small_dataset & generate_rows(30, ["a", "b", "c"], seed=8)
    assert {row[4] for row in small_dataset} == {5, 6, 7}
    assert all(row[1].startswith("http://other.example/?q=") for row in small_dataset)


def test_rejects_vocabulary_without_usable_words(spark):
    with pytest.raises(ValueError, match="no usable word"):
        generate_salted_requests(
            GeneratorConfig(1),
            make_df(spark, user_agent=["a"]),
            make_df(spark, word=[""]),
        )
