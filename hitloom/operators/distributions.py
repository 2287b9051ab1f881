"""Exact order statistics and distribution comparisons, without sorting a group in a single task.

Both operators work in two phases. A histogram over about sqrt(n) value ranges, pre-aggregated
before the shuffle, identifies the few ranges that can contain the result. Only the rows in those
ranges are then sorted, each range separately, with equal values aggregated into one row.

The input is scanned several times, so pass a materialized DataFrame. Group keys and values must not
be null.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.operators.joins import broadcast_if_small
from hitloom.operators.ranges import compute_range_boundaries, with_range_id
from hitloom.sources.scratch import checkpoint_dataframe

PositionFn = Callable[[Column], Column]


def percentile_position(percent: int) -> PositionFn:
    """Return a function of n giving the nearest-rank position: ceiling(percent * n / 100)."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, PositionFn],
    weight: str | None = None,
) -> DataFrame:
    """Return each group's values at the given 1-based positions in ascending order.

    ``positions`` maps the name of each result column to a function of the group size. ``weight``
    optionally names a column holding the number of equal values that each row represents.
    """
    bucketed = with_range_id(
        df, value_col, compute_range_boundaries(df, value_col, math.isqrt)
    )
    size = (F.sum(weight) if weight else F.count("*")).alias("size")
    target_ranks = {
        name: position_fn(F.col("n")) for name, position_fn in positions.items()
    }

    histogram = _with_cumulative_counts(
        bucketed.groupBy(*group_cols, "range").agg(size),
        group_cols,
        "size",
        "before",
        "n",
    )
    contains_target = F.exists(
        F.array(*target_ranks.values()),
        lambda rank: rank.between(F.col("before") + 1, F.col("before") + F.col("size")),
    )
    target_ranges = broadcast_if_small(
        checkpoint_dataframe(histogram.filter(contains_target).drop("size"))
    )

    value_counts = (
        bucketed.join(target_ranges, [*group_cols, "range"])
        .groupBy(*target_ranges.columns, value_col)
        .agg(size)
    )
    range_window = Window.partitionBy(*group_cols, "range").orderBy(value_col)
    cumulative = value_counts.withColumn(
        "reached", F.col("before") + F.sum("size").over(range_window)
    )
    agg_exprs = (
        F.min(F.when(F.col("reached") >= rank, F.col(value_col))).alias(name)
        for name, rank in target_ranks.items()
    )
    return cumulative.groupBy(*group_cols).agg(*agg_exprs)


def ks_statistic(
    df: DataFrame, group_cols: Sequence[str], value_col: str, is_left: Column
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic for each group with rows in both samples.

    Returns the group columns, the sample sizes ``left_n`` and ``right_n``, and the statistic as
    ``distance``.
    """
    bucketed = with_range_id(
        df, value_col, compute_range_boundaries(df, value_col, math.isqrt)
    )
    sample_counts = F.count_if(is_left).alias("left"), F.count_if(~is_left).alias(
        "right"
    )

    def cdf_gap(left_count: Column | int, right_count: Column | int) -> Column:
        """Return the gap between the empirical CDFs at the given row counts into a range."""
        left_cdf = (F.col("left_before") + left_count) / F.nullif("left_n", F.lit(0))
        right_cdf = (F.col("right_before") + right_count) / F.nullif(
            "right_n", F.lit(0)
        )
        return F.abs(left_cdf - right_cdf)

    histogram = bucketed.groupBy(*group_cols, "range").agg(*sample_counts)
    for side in ("left", "right"):
        histogram = _with_cumulative_counts(
            histogram, group_cols, side, f"{side}_before", f"{side}_n"
        )
    # The gaps at range ends are exact and give a lower bound on the statistic. Within a range, the
    # gap is largest if one sample sorts entirely before the other, which gives an upper bound.
    lower_bound = F.max(cdf_gap(F.col("left"), F.col("right"))).over(
        Window.partitionBy(*group_cols)
    )
    upper_bound = F.greatest(cdf_gap(F.col("left"), 0), cdf_gap(0, F.col("right")))
    candidates = histogram.withColumn("known", lower_bound).filter(
        upper_bound >= F.col("known")
    )
    target_ranges = broadcast_if_small(
        checkpoint_dataframe(candidates.drop("left", "right", "known"))
    )

    value_counts = (
        bucketed.join(target_ranges, [*group_cols, "range"])
        .groupBy(*target_ranges.columns, value_col)
        .agg(*sample_counts)
    )
    range_window = Window.partitionBy(*group_cols, "range").orderBy(value_col)
    running_counts = F.sum("left").over(range_window), F.sum("right").over(range_window)
    gaps = value_counts.withColumn("gap", cdf_gap(*running_counts))
    return gaps.groupBy(*group_cols, "left_n", "right_n").agg(
        F.max("gap").alias("distance")
    )


def _with_cumulative_counts(
    histogram: DataFrame,
    group_cols: Sequence[str],
    size_col: str,
    before_col: str,
    total_col: str,
) -> DataFrame:
    """Add the sums of ``size_col`` over the group's preceding ranges and over all its ranges."""
    running_window = Window.partitionBy(*group_cols).orderBy("range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            before_col: F.sum(size_col).over(running_window) - F.col(size_col),
            total_col: F.sum(size_col).over(full_window),
        }
    )
