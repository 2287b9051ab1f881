"""Test the distributed operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitloom.operators.components import connected_components
from hitloom.operators.counts import leaderboard_order
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.distributions import (
    ks_statistic,
    order_statistics,
    percentile_position,
)
from hitloom.operators.history import top_agents_per_step
from hitloom.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    salted_join,
    tiled_join,
)
from hitloom.operators.ranking import with_row_number, with_rank, with_running_total
from hitloom.operators.sessions import (
    compute_time_boundaries,
    merge_spans,
    aggregate_spans,
)
from hitloom.reports import clients, prices, topics
from hitloom.session import default_settings
from tests.support import (
    MIDNIGHT,
    Request,
    assert_same_rows,
    make_df,
    make_log_df,
    message,
    get_physical_plan,
    make_requests_df,
    collect_tuples,
)


def test_deduplicate_removes_duplicates_and_preserves_negative_zero(spark):
    requests = make_requests_df(
        spark, [Request("a", latitude=-0.0)] * 3 + [Request("b")]
    )
    actual = sorted(collect_tuples(deduplicate_requests(requests, "latitude")))
    assert repr(actual) == repr([("a", -0.0), ("b", 1.5)])


def test_ties_share_a_rank(spark):
    counts = make_df(spark, user_agent=["a", None, "", "b"], count=[2, 5, 2, 1])
    expected = [(None, 5, 0.5, 1), ("", 2, 0.2, 2), ("a", 2, 0.2, 2), ("b", 1, 0.1, 4)]
    assert_same_rows(with_rank(counts), expected)


def test_row_numbers_follow_byte_order_across_range_partitions(spark):
    agents = [None, "", "\uff23", "\U0001f40c", *(f"agent {i}" for i in range(3_000))]
    counts = [1, 1, 1, 1, *random.Random(0).choices([1, 1, 1, 2, 9], k=3_000)]
    expected = sorted(
        zip(agents, counts), key=lambda r: (-r[1], r[0] is not None, r[0] or "")
    )
    actual = with_row_number(
        make_df(spark, user_agent=agents, count=counts), leaderboard_order(), "position"
    )
    assert collect_tuples(actual) == [
        (*row, position) for position, row in enumerate(expected, 1)
    ]


def test_running_totals_accumulate_across_blocks(spark):
    steps = sorted(random.Random(0).sample(range(-200_000, 200_000), 300))
    df = make_df(
        spark, group=["a"] * 300 + ["b"], step=[*steps, 7], amount=[*range(300), 5]
    )
    totals = list(accumulate(range(300)))
    expected = [
        ("a", step, i, totals[i], totals[-1], steps[0]) for i, step in enumerate(steps)
    ]
    actual = with_running_total(df, ["group"], "step", "amount")
    assert_same_rows(actual, [*expected, ("b", 7, 5, 5, 5, 7)])


@pytest.mark.parametrize("block", [4, 256])
def test_top_agents_per_step_carries_forward_inactive_agents(spark, block):
    rng = random.Random(0)
    counts = Counter()
    count_updates = []
    expected = []
    for step in range(1, 65):
        step_counts = Counter(
            rng.choices([None, *"abcdefghijklmnop"], k=rng.choice([1, 1, 12]))
        )
        counts.update(step_counts)
        count_updates += [(agent, step, counts[agent]) for agent in step_counts]
        ranked = sorted(counts, key=lambda agent: (-counts[agent], agent or ""))
        expected += [
            (agent, step, counts[agent], position)
            for position, agent in enumerate(ranked[:3], 1)
        ]
    agent, step, count = zip(*count_updates)
    actual = top_agents_per_step(
        make_df(spark, user_agent=agent, step=step, count=count), 64, 3, block
    )
    assert_same_rows(actual, expected)


def make_sample_groups(seed):
    rng = np.random.default_rng(seed)
    return {
        "smooth": rng.normal(size=3_000),
        "shifted": rng.normal(seed, size=2_001),
        "one value holds half": np.where(
            rng.random(2_000) < 0.5, 1.25, rng.normal(size=2_000)
        ),
        "narrow": 1e9 + rng.random(500) * 1e-4,
        "zeros": rng.choice([-0.0, 0.0, 1e-320, -1e300], 200),
        "single": np.array([4.0]),
        f"only with seed {seed}": rng.random(2),
    }


def groups_to_dataframe(spark, groups):
    names = [name for name, values in groups.items() for _ in values]
    return make_df(spark, group=names, value=np.concatenate(list(groups.values())))


@pytest.mark.parametrize("weighted", [False, True])
def test_order_statistics_are_exact(spark, weighted):
    groups = make_sample_groups(0)
    percents = (1, 25, 50, 99, 100)
    df = groups_to_dataframe(spark, groups)
    df = df.groupBy("group", "value").count() if weighted else df
    positions = {f"p{percent}": percentile_position(percent) for percent in percents}
    actual = order_statistics(
        df, ["group"], "value", positions, "count" if weighted else None
    )
    assert set(collect_tuples(actual)) == {
        (
            name,
            *(
                sorted(values)[-(-percent * len(values) // 100) - 1]
                for percent in percents
            ),
        )
        for name, values in groups.items()
    }


def test_ks_statistic_is_exact(spark):
    left = make_sample_groups(0)
    right = make_sample_groups(1)

    def reference_ks(a, b):
        return max(abs((a <= x).mean() - (b <= x).mean()) for x in {*a, *b})

    df = groups_to_dataframe(spark, left).withColumn("is_left", F.lit(True))
    df = df.union(groups_to_dataframe(spark, right).withColumn("is_left", F.lit(False)))
    expected = [
        (
            name,
            len(left[name]),
            len(right[name]),
            float(reference_ks(left[name], right[name])),
        )
        for name in left.keys() & right.keys()
    ]
    assert_same_rows(ks_statistic(df, ["group"], "value", F.col("is_left")), expected)


def test_connected_components_handles_chains_stars_and_cycles(spark):
    nodes = random.Random(0).sample(range(100_000), 9_000)
    components = (
        nodes[:3_000],
        nodes[3_000:8_900],
        nodes[8_900:8_997],
        nodes[-3:-1],
        nodes[-1:],
    )
    chain, star, cycle, pair, self_loop = components
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star[1:])]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), pair, pair[::-1], self_loop * 2]
    a, b = zip(*edges)

    actual = defaultdict(list)
    for node, label in connected_components(make_df(spark, a=a, b=b)).collect():
        actual[label].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, components))
    assert all(label in members for label, members in actual.items())


@pytest.mark.parametrize("limit", [0, 2**20])
def test_lookup_join_returns_same_rows_when_broadcast_or_salted(spark, limit):
    keys = ["hot"] * 300 + ["rare", "unknown", None]
    df = make_df(spark, key=keys, number=range(len(keys)))
    lookup_df = make_df(spark, key=["hot", "rare", "unused"], values=[[1, 2], [], None])
    values_by_key = {"hot": [1, 2], "rare": []}
    actual = lookup_join(df, lookup_df, ["key"], "number", limit)
    assert ("_salt" in get_physical_plan(actual)) == (limit == 0)
    assert_same_rows(
        actual, [(key, i, values_by_key.get(key)) for i, key in enumerate(keys)]
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    keys = ["hot"] * 600 + ["rare", "unknown", None]
    df = make_df(spark, key=keys, number=range(len(keys))).repartition("key")
    lookup_df = make_df(spark, key=["hot", "rare", "unused"], value=[3, 4, 6])
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_join(
            df, lookup_df, df.groupBy("key").count(), "number", salt_rows=10
        )
        actual = collect_tuples(joined.withColumn("task", F.spark_partition_id()))
    assert sorted(row[:3] for row in actual) == [
        (k, i, len(k)) for i, k in enumerate(keys[:601])
    ]
    assert len({partition_id for key, *_, partition_id in actual if key == "hot"}) > 1


def reference_sessions(visits, session_gap):
    """Sessionize (ip, timestamp) pairs in plain Python, returning (ip, start, end, count) rows."""
    sessions = []
    for ip, timestamp in sorted(visits):
        if (
            not sessions
            or sessions[-1][0] != ip
            or timestamp - sessions[-1][2] >= session_gap
        ):
            sessions.append([ip, timestamp, timestamp, 0])
        sessions[-1][2:] = timestamp, sessions[-1][3] + 1
    return sessions


@pytest.mark.parametrize("pause", [1, 7])
def test_incremental_sessionization_matches_reference(spark, pause):
    rng = random.Random(0)
    visits = [(rng.choice("ab"), rng.randrange(-300, 300)) for _ in range(300)]
    visits += [("a", 2**63 - 1), ("c", -(2**63)), ("c", 2**63 - 1)]

    def build_spans(batch):
        ip, timestamp = zip(*batch)
        return aggregate_spans(make_df(spark, ip=ip, timestamp=timestamp), pause)

    existing_sessions = merge_spans(build_spans(visits[:200]), pause).drop("session_no")
    merged = merge_spans(
        existing_sessions.unionByName(build_spans(visits[200:])), pause
    )
    assert_same_rows(merged.drop("session_no"), reference_sessions(visits, pause))


@pytest.mark.parametrize("slots_per_era", [1, 10])
def test_sessions_merge_across_time_boundaries(spark, slots_per_era):
    rng = random.Random(0)
    visits = [(rng.choice("aaab"), rng.randrange(-900, 900)) for _ in range(600)]
    visits += [("b", rng.randrange(-(2**63), 2**63)) for _ in range(50)]
    ip, timestamp = zip(*visits)
    requests = make_df(spark, ip=ip, timestamp=timestamp)

    boundaries = compute_time_boundaries(requests, 7, slots_per_era)
    assert len(boundaries) > 10 and not compute_time_boundaries(requests, 7)
    expected = [
        (ip, session_no, *session[1:])
        for ip, ip_sessions in groupby(
            reference_sessions(visits, 7), key=lambda session: session[0]
        )
        for session_no, session in enumerate(ip_sessions, 1)
    ]
    assert_same_rows(
        merge_spans(aggregate_spans(requests, 7), 7, eras=boundaries), expected
    )


@pytest.mark.parametrize(("limit", "fits"), [(199, False), (200, True)])
def test_broadcasts_only_within_size_limit(spark, limit, fits):
    df = spark.range(100)
    five_longs_df = spark.range(5)
    assert prefilter_by_keys(df, five_longs_df, "id", limit).count() == (
        5 if fits else 100
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            df.join(broadcast_if_small(five_longs_df, limit), "id")
        )
    assert ("BroadcastHashJoin" in plan) == fits


def test_tiled_join_matches_inner_join_and_spreads_hot_key(spark):
    def make_join_input(column, **key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        return make_df(spark, key=keys, **{column: range(len(keys))})

    left = make_join_input("a", both=120, left=50, right=1, cool=3, only_left=40)
    right = make_join_input("b", both=90, left=2, right=60, cool=3, only_right=40)
    joined = tiled_join(left, right, ["key"], tile=10)
    assert_same_rows(joined, collect_tuples(left.join(right, "key")))
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < 0.5 * sum(partition_sizes)


def test_peak_rate_windows_span_block_boundaries(spark):
    timestamps = [
        MIDNIGHT - 300,
        MIDNIGHT - 299,
        MIDNIGHT - 1,
        MIDNIGHT,
        MIDNIGHT,
        MIDNIGHT + 299,
    ]
    requests = [Request(str(i), timestamp=ts) for i, ts in enumerate(timestamps)]
    actual = clients.peak_rates(make_requests_df(spark, requests * 2), limit=3)
    assert collect_tuples(actual) == [("10.0.0.1", 6, 4, MIDNIGHT, 2)]


def test_throughput_reports_multiple_milestones_in_same_second(spark):
    arrival_times = [10.9] * 4 + [12.1] + [100_010.0] * 4
    logs = topics.union_with_source(
        {"a": make_log_df(spark, [message(b"", ts) for ts in arrival_times])}
    )
    expected = [(2, 0, None), (4, 0, None), (6, 100_000, 6e-5), (8, 100_000, 8e-5)]
    assert_same_rows(topics.throughput(logs, every=2).drop("source"), expected)


def test_effect_sizes_are_null_for_zero_variance(spark):
    requests = [
        Request(
            f"{agent}{i}",
            user_agent=agent,
            latitude=0.1,
            longitude=1e9 + i % 2,
            price=price,
        )
        for agent, price, size in [("Opera", 0.3, 6), ("Chrome", 0.7, 10)]
        for i in range(size)
    ]
    actual = prices.effect_sizes(
        {"made-up": make_requests_df(spark, requests)}
    ).collect()
    assert {row.field: (row.eta_squared, row.f_statistic) for row in actual} == {
        "latitude": (None, None),
        "longitude": pytest.approx((0, 0), abs=1e-9),
        "price": (1.0, None),
    }
