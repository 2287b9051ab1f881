"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from hitloom.operators.messages import decode_valid_messages
from hitloom.plans import PLANS
from hitloom.sources.datasets import read_table
from tests.support import get_physical_plan


def get_plan_operators(df):
    """Return the physical plan's operator names in bottom-up order, starting with the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("agent_counts_by_window", "user_agent:string,timestamp:bigint"),
        ("client_peak_rates", "uuid:string,ip:string,timestamp:bigint"),
        ("approx_price_quantiles", "user_agent:string,price:double"),
        ("topic_text_dump", "value:binary,partition:int,offset:bigint"),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    plan = get_physical_plan(PLANS[name](spark, sample_dir))
    assert re.findall("ReadSchema: struct<(.*)>", plan) == [columns]


def test_geo_bounds_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(PLANS["geo_grid_traffic"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(latitude,-89", plan)


@pytest.mark.parametrize(
    "name",
    [
        "agent_counts_by_window",
        "browser_traffic_rollup",
        "client_peak_rates",
        "client_profiles",
        "client_sessions",
        "reconcile_topics",
        "topic_partition_health",
    ],
)
def test_partial_aggregation_precedes_first_shuffle(spark, sample_dir, name):
    operators = get_plan_operators(PLANS[name](spark, sample_dir))
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_window_group_limit_precedes_shuffle(spark, sample_dir):
    operators = get_plan_operators(PLANS["top_agents_per_hour"](spark, sample_dir))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_filters_do_not_duplicate_decoding(spark, sample_dir):
    def decode_and_filter(wire_format):
        log = read_table(spark, sample_dir, f"{wire_format}_topic")
        return decode_valid_messages(log, wire_format).filter(
            "price > 1 AND user_agent IS NOT NULL"
        )

    assert get_plan_operators(decode_and_filter("avro")).count("ArrowEvalPython") == 1
    # One from_json call parses every payload; the other re-parses only the ambiguous ones.
    assert get_physical_plan(decode_and_filter("json")).count("from_json(") == 2
