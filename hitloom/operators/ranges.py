"""Range partitioning of a numeric column into ranges with similar row counts.

As in Spark's own sort, boundaries are randomly sampled. They only affect load balancing: every row
is assigned a range, and range-based operators return the same results for any boundaries.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_BOUNDARIES = 2**16


def compute_range_boundaries(
    df: DataFrame, value_col: str, sample_size_fn: Callable[[int], int]
) -> list[float]:
    """Sample about ``sample_size_fn(n)`` boundaries from n rows, capped at roughly 65,536."""
    row_count = df.count()
    sample_size = min(sample_size_fn(row_count), _MAX_BOUNDARIES)
    if not sample_size:
        return []
    sampled_rows = (
        df.select(_as_double(value_col))
        .sample(fraction=sample_size / row_count, seed=0)
        .collect()
    )
    return [boundary for (boundary,) in sampled_rows if not math.isnan(boundary)]


def with_range_id(
    df: DataFrame, value_col: str, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``range``, the bucket index of ``value_col`` when split at ``boundaries`` and at zero."""
    splits = sorted({-math.inf, 0.0, math.inf, *boundaries})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_number", outputCol="range", handleInvalid="keep"
    )
    bucketed_df = bucketizer.transform(df.withColumn("_number", _as_double(value_col)))
    return bucketed_df.select(*df.columns, F.col("range").cast("int"))


def _as_double(value_col: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0, so both always fall in the same range.
    return F.col(value_col).cast("double") + 0.0
