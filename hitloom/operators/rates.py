"""Per-client request rates over a sliding time window."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.epochs import BATCH_SECONDS, bucket_number

_WINDOWS_PER_BLOCK = 32


def rolling_request_counts(
    requests: DataFrame, window_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Return the request ``count`` and rolling count (``load``) per ``ip`` and ``timestamp``.

    ``load`` covers the trailing ``window_seconds``. Requests are pre-aggregated per second and
    bucketed into time blocks. Each window partition holds one client's counts for one block and
    the end of the previous block, so its size is bounded regardless of traffic volume.
    """
    block_seconds = window_seconds * _WINDOWS_PER_BLOCK
    block = bucket_number(F.col("timestamp"), block_seconds)
    offset = F.pmod("timestamp", F.lit(block_seconds))
    block_shifts = F.when(
        offset > block_seconds - window_seconds, F.lit([0, 1])
    ).otherwise(F.lit([0]))
    blocked_counts = (
        requests.groupBy("ip", "timestamp")
        .count()
        .withColumn("ahead", F.explode(block_shifts))
        .withColumns(
            {
                "block": block + F.col("ahead"),
                "at": offset - F.col("ahead") * block_seconds,
            }
        )
    )

    # Subtracting two running sums costs one step per row, whereas a sliding sum costs hundreds.
    block_window = Window.partitionBy("ip", "block").orderBy("at")
    running_count = F.sum("count").over(
        block_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = F.sum("count").over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_seconds)
    )
    rolling_counts = blocked_counts.withColumn(
        "load", running_count - F.coalesce(expired_count, F.lit(0))
    )
    return rolling_counts.filter(F.col("ahead") == 0).select(
        "ip", "timestamp", "count", "load"
    )
