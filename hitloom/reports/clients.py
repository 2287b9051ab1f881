"""Client activity reports by IP. IPs are compared as strings, and requests are deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import (
    BATCH_SECONDS,
    DAY,
    bucket_number,
    floor_to_multiple,
)
from hitloom.operators.components import connected_components
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.joins import salted_lookup_join
from hitloom.operators.ranking import top_n_per_group
from hitloom.operators.rates import rolling_request_counts
from hitloom.operators.sessions import (
    SESSION_GAP_SECONDS,
    compute_time_boundaries,
    merge_spans,
    aggregate_spans,
)
from hitloom.schema import TIMESTAMP_RANGE

RATE_LIMIT = 20
RARE_AGENT_MAX_IPS = 5


def profiles(requests: DataFrame) -> DataFrame:
    """Return one row per IP with its activity, total spend and most frequent user agent."""
    day = bucket_number(F.col("timestamp"), DAY)
    deduped = deduplicate_requests(requests, "ip", "user_agent", "timestamp", "price")
    # Grouping sets compute the (ip, user_agent) and (ip, day) aggregates in a single pass.
    partial_aggs = (
        deduped.withColumn("day", day)
        .groupingSets([("ip", "user_agent"), ("ip", "day")], "ip", "user_agent", "day")
        .agg(
            F.count("*").alias("requests"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.sum("price").alias("spent"),
        )
    )
    is_day = F.col("day").isNotNull()
    is_agent = F.col("user_agent").isNotNull()
    agent_sort_key = F.when(is_agent, F.struct(-F.col("requests"), "user_agent"))
    return partial_aggs.groupBy("ip").agg(
        F.sum(F.when(is_day, F.col("requests"))).alias("count"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.count("day").alias("active_days"),
        F.sum(F.when(is_day, F.col("spent"))).alias("price_sum"),
        F.sum(F.when(~is_day & ~is_agent, F.col("requests")).otherwise(0)).alias(
            "agentless"
        ),
        F.count("user_agent").alias("agents"),
        F.min(agent_sort_key)["user_agent"].alias("usual_agent"),
    )


def sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize requests by IP. A session ends after at least ``gap_seconds`` of inactivity."""
    request_sort_key = F.struct("timestamp", "uuid", "origin")
    spans = aggregate_spans(
        deduplicate_requests(requests, "ip", "origin", "timestamp", "price"),
        gap_seconds,
        F.sum("price").alias("price_sum"),
        F.min(request_sort_key)["origin"].alias("entry_origin"),
        F.max(request_sort_key)["origin"].alias("exit_origin"),
    )
    return merge_spans(
        spans,
        gap_seconds,
        F.sum("price_sum").alias("price_sum"),
        F.min_by("entry_origin", "session_start").alias("entry_origin"),
        F.max_by("exit_origin", "session_end").alias("exit_origin"),
        eras=compute_time_boundaries(requests, gap_seconds),
    )


def peak_rates(
    requests: DataFrame, window_seconds: int = BATCH_SECONDS, limit: int = RATE_LIMIT
) -> DataFrame:
    """Find each client's peak load and count the requests whose load exceeded ``limit``.

    A request's load is the client's request count in the trailing window of ``window_seconds``.
    """
    loads = rolling_request_counts(
        deduplicate_requests(requests, "ip", "timestamp"), window_seconds
    )
    peak = F.min(F.struct((-F.col("load")).alias("negated"), "timestamp"))
    return loads.groupBy("ip").agg(
        F.sum("count").alias("count"),
        F.max("load").alias("peak_load"),
        peak["timestamp"].alias("peak_at"),
        F.sum(F.when(F.col("load") > limit, F.col("count")).otherwise(0)).alias(
            "over_limit"
        ),
    )


def linked_groups(requests: DataFrame, max_ips: int = RARE_AGENT_MAX_IPS) -> DataFrame:
    """Group IPs into connected components, linked by user agents seen on at most ``max_ips`` IPs.

    Each group is likely a single device or crawler that rotates its IP.
    """
    with_ip = requests.filter(F.col("ip") != "")
    agent_ips = (
        with_ip.filter(F.col("user_agent") != "").select("user_agent", "ip").distinct()
    )
    # max_ips + 1 IPs are enough to rule out a user agent as too common, so drop the rest.
    capped_agent_ips = top_n_per_group(agent_ips, ["user_agent"], ["ip"], max_ips + 1)
    agent_window = Window.partitionBy("user_agent")
    # Linking each IP to the user agent's minimum IP gives the same components as linking all pairs.
    star_edges = capped_agent_ips.select(
        F.min("ip").over(agent_window).alias("a"),
        F.col("ip").alias("b"),
        F.count("*").over(agent_window).alias("ips"),
    )
    edges = star_edges.filter((F.col("ips") <= max_ips) & (F.col("a") != F.col("b")))

    members = connected_components(edges).withColumnRenamed("node", "ip")
    groups = members.groupBy("label").agg(
        F.min("ip").alias("least"), F.count("*").alias("size")
    )
    linked_ips = salted_lookup_join(members, groups, ["label"], spread_by="ip")
    all_ips = with_ip.select("ip").distinct()
    return all_ips.join(linked_ips, "ip", "left").select(
        "ip",
        F.coalesce("least", "ip").alias("group_ip"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def retention_cohorts(requests: DataFrame) -> DataFrame:
    """Compute daily retention and spend for client cohorts defined by first active day.

    Requests with out-of-range timestamps are excluded, and the rest are deduplicated by uuid.
    """
    valid_requests = requests.filter(F.col("timestamp").between(*TIMESTAMP_RANGE))
    deduped = deduplicate_requests(
        valid_requests, "ip", floor_to_multiple("timestamp", DAY).alias("day"), "price"
    )
    client_days = deduped.groupBy("ip", "day").agg(
        F.count("*").alias("count"), F.sum("price").alias("sum")
    )

    # Partitions of both windows hold at most one row per day.
    cohorts = client_days.withColumn(
        "cohort_start", F.min("day").over(Window.partitionBy("ip"))
    )
    days_since = (
        ((F.col("day") - F.col("cohort_start")) / DAY).cast("int").alias("days_since")
    )
    cohort_days = cohorts.groupBy("cohort_start", days_since).agg(
        F.count("*").alias("active_clients"),
        F.sum("count").alias("count"),
        F.sum("sum").alias("price_sum"),
    )
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_start"))
    return cohort_days.select(
        "cohort_start",
        "days_since",
        cohort_size.alias("cohort_size"),
        "active_clients",
        (F.col("active_clients") / cohort_size).alias("retention"),
        "count",
        "price_sum",
    )
