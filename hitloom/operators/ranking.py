"""Ranks, row numbers and running totals without a global window over all rows.

A window over an entire table or group runs in a single task. These operators apply such windows
only to a much smaller summary of the data and do the remaining work in parallel.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.sources.scratch import checkpoint_dataframe

# monotonically_increasing_id stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33
_BLOCK_BITS = 12


def with_rank(counts: DataFrame) -> DataFrame:
    """Add ``rank`` (1 plus the number of rows with a higher ``count``) and ``share`` of the total.

    Only distinct counts are ranked. N requests yield at most sqrt(2N) distinct counts, under
    1.5 million for a trillion requests, which bounds the window size.
    """
    preceding_window = Window.orderBy(F.desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tie_counts = counts.groupBy("count").agg(F.count("*").alias("tied"))
    ranks = tie_counts.select(
        "count",
        (F.coalesce(F.sum("tied").over(preceding_window), F.lit(0)) + 1).alias("rank"),
        (
            F.col("count") / F.sum(F.col("count") * F.col("tied")).over(full_window)
        ).alias("share"),
    )
    return counts.join(ranks, "count").select(*counts.columns, "share", "rank")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add consecutive row numbers, starting at 1, in ``output_col``.

    The sort is range-partitioned. Only partition sizes are collected, to compute each partition's
    starting offset. The checkpoint keeps the partitioning stable between the two passes.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = F.get(F.lit(list(offsets)).cast("array<bigint>"), partition_id)
    return sorted_df.withColumn(output_col, offset + F.col(output_col) % 2**_ROW_BITS)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps only
    its local top rows before the shuffle, so a large group is never shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_running_total(
    df: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add the cumulative sum (``running``) and group sum (``total``) of ``value_col``.

    ``order_col`` must be an integer that is unique within each group; ``first_step`` is its group
    minimum. Its values are bucketed into blocks of 4,096 that are summed independently, so the
    group-wide window only sees block totals. ``group_cols`` must not contain nulls.
    """
    blocked_df = checkpoint_dataframe(df).withColumn(
        "_block", F.shiftright(order_col, _BLOCK_BITS)
    )
    group_window = Window.partitionBy(*group_cols)
    block_totals = blocked_df.groupBy(*group_cols, "_block").agg(
        F.sum(value_col).alias("sum"), F.min(order_col).alias("least")
    )
    offsets = block_totals.select(
        *group_cols,
        "_block",
        (F.sum("sum").over(group_window.orderBy("_block")) - F.col("sum")).alias(
            "_before"
        ),
        F.sum("sum").over(group_window).alias("total"),
        F.min("least").over(group_window).alias("first_step"),
    )
    block_running_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "_block").orderBy(order_col)
    )
    return blocked_df.join(offsets, [*group_cols, "_block"]).select(
        *df.columns,
        (F.col("_before") + block_running_sum).alias("running"),
        "total",
        "first_step",
    )
