"""Traffic by browser family and day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitloom.functions.browsers import OTHER, browser_family, major_version
from hitloom.functions.epochs import DAY, floor_to_multiple
from hitloom.operators.counts import count_by_user_agent
from hitloom.session import default_settings
from hitloom.sources.tables import Table

# Each HLL sketch has 2**14 registers: about 8 KB, and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# Bad client clocks produce many distinct days, and by default a task falls back to sort-based
# aggregation at 128 groups.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}


def traffic_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate requests, exact distinct IPs and price by day and family, with all subtotals.

    ``share`` is relative to the day's requests at the finest level, and to all requests otherwise.
    """
    # Pre-aggregate by client so that the cube does not expand the raw rows.
    client_totals = requests.groupBy(_day_start(), browser_family(), "ip").agg(
        F.count("*").alias("count"), F.sum("price").alias("price_sum")
    )
    cube_df = client_totals.cube("day_start", "family").agg(
        _rollup_level(),
        F.sum("count").alias("count"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.sum("price_sum").alias("price_sum"),
    )
    daily_total = F.sum("count").over(Window.partitionBy("level", "day_start"))
    denominator = F.when(F.col("level") == "day_family", daily_total).otherwise(
        requests.count()
    )
    return cube_df.select(
        *("level", "day_start", "family", "count", "distinct_ips", "price_sum"),
        (F.col("count") / denominator).alias("share"),
    )


def version_share(requests: DataFrame) -> DataFrame:
    """Compute each major version's share of its browser family's daily requests."""
    # User agents repeat heavily, so aggregate first and parse each one once per day.
    agent_counts = count_by_user_agent(
        requests.filter(F.col("user_agent").isNotNull()), _day_start()
    )
    version = major_version(F.col("user_agent"), F.col("family")).alias("version")
    version_counts = (
        agent_counts.select("*", browser_family())
        .filter(F.col("family") != OTHER.name)
        .groupBy("day_start", "family", version)
        .agg(F.sum("count").alias("count"))
    )
    family_totals = version_counts.groupBy("day_start", "family").agg(
        F.sum("count").alias("total")
    )
    return version_counts.join(family_totals, ["day_start", "family"]).select(
        *version_counts.columns, (F.col("count") / F.col("total")).alias("share")
    )


def open_sketch_table(spark: SparkSession, path: str) -> Table:
    """Open the table of request counts and mergeable HLL sketches of IPs per day and family."""
    return Table(
        spark, path, "day_start bigint, family string, count bigint, sketch binary"
    )


def add_client_sketches(
    requests: DataFrame, sketch_table: Table, label: str | None = None
) -> None:
    """Append counts and HLL sketches of ``requests`` to the table. Idempotent per ``label``."""
    # Hash the IP first, because hll_sketch_agg ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("ip"), _SKETCH_PRECISION).alias("sketch")
    grouped = requests.groupBy(_day_start(), browser_family())
    with default_settings(requests.sparkSession, _SKETCH_AGGREGATION_CONF):
        sketch_table.append(grouped.agg(F.count("*").alias("count"), sketch), label)


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct IPs per day and family, per family and overall."""
    estimates = sketches.rollup("family", "day_start").agg(
        _rollup_level(),
        F.sum("count").alias("count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_ips"),
    )
    return estimates.select("level", "day_start", "family", "count", "distinct_ips")


def _day_start() -> Column:
    return floor_to_multiple("timestamp", DAY).alias("day_start")


def _rollup_level() -> Column:
    by_day = F.grouping("day_start") == 0
    by_family = F.grouping("family") == 0
    level = (
        F.when(by_day & by_family, "day_family")
        .when(by_day, "day")
        .when(by_family, "family")
    )
    return level.otherwise("total").alias("level")
