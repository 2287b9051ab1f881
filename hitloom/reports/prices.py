"""Price and location statistics by browser family, showing the correlations salting injects."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family, case_by_family
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.distributions import (
    ks_statistic,
    order_statistics,
    percentile_position,
)
from hitloom.operators.ranking import with_running_total
from hitloom.schema import DOUBLE_COLUMNS
from hitloom.sources.scratch import materialize

PERCENTILES = (1, 25, 50, 75, 95, 99)
_IQR_MULTIPLIER = 1.5


def browser_profile(requests: DataFrame) -> DataFrame:
    """Compute price and latitude statistics per family, and count values outside its ranges."""
    deduped = materialize(
        deduplicate_requests(requests, browser_family(), "price", "latitude").drop(
            "uuid"
        )
    )
    family = F.col("family")
    price = F.col("price")
    latitude = F.col("latitude")
    price_in_range = case_by_family(
        family, lambda f: (price >= f.price_low) & (price < f.price_high)
    )
    latitude_in_range = case_by_family(
        family, lambda f: latitude.between(f.latitude_low, f.latitude_high)
    )
    summary = deduped.groupBy("family").agg(
        F.count("*").alias("count"),
        F.avg(price).alias("mean_price"),
        F.stddev_samp(price).alias("stddev_price"),
        F.avg(latitude).alias("mean_latitude"),
        F.count_if(~price_in_range).alias("price_outside"),
        F.count_if(~latitude_in_range).alias("latitude_outside"),
    )
    lower_median_position = percentile_position(50)
    median_positions = {
        "lower": lower_median_position,
        "upper": lambda n: n + 1 - lower_median_position(n),
    }
    return summary.join(
        order_statistics(deduped, ["family"], "price", median_positions), "family"
    ).select(
        *("family", "count", "mean_price"),
        ((F.col("lower") + F.col("upper")) / 2).alias("median_price"),
        *("stddev_price", "mean_latitude", "price_outside", "latitude_outside"),
    )


def price_histogram(requests: DataFrame, bucket_width: float = 10) -> DataFrame:
    """Count rows per family and price ``bucket``, with the cumulative share within each family."""
    bucket = F.floor(F.col("price") / bucket_width).alias("bucket")
    counts = requests.groupBy(browser_family(), bucket).count()
    return with_running_total(counts, ["family"], "bucket", "count").select(
        *counts.columns, (F.col("running") / F.col("total")).alias("cumulative_share")
    )


def price_outliers(requests: DataFrame) -> DataFrame:
    """Return requests priced outside their family's Tukey fences, using exact quartiles."""
    deduped = materialize(deduplicate_requests(requests, browser_family(), "price"))
    quartile_positions = {"q1": percentile_position(25), "q3": percentile_position(75)}
    fence_margin = _IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    fences = order_statistics(deduped, ["family"], "price", quartile_positions).select(
        "family",
        (F.col("q1") - fence_margin).alias("low_fence"),
        (F.col("q3") + fence_margin).alias("high_fence"),
    )
    is_low = F.col("price") < F.col("low_fence")
    is_high = F.col("price") > F.col("high_fence")
    side = F.when(is_low, "low").otherwise("high").alias("side")
    # Safe to broadcast: fences has one row for each of the four families.
    outliers = deduped.join(F.broadcast(fences), "family").filter(is_low | is_high)
    return outliers.select("uuid", "family", "price", side, "low_fence", "high_fence")


def approximate_percentiles(
    requests: DataFrame,
    percents: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate price percentiles per family in one pass, within a relative ``rank_error``."""
    quantiles = [percent / 100 for percent in percents]
    summaries = requests.groupBy(browser_family()).agg(
        F.count("*").alias("count"),
        F.percentile_approx("price", quantiles, int(1 / rank_error)).alias("price"),
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percents)).alias("percent"), "price"))
    return summaries.select("family", "count", pairs).select(
        "family", "percent", "count", "price"
    )


def effect_sizes(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Run a one-way ANOVA by family for each numeric field of each named dataset.

    ``eta_squared`` is the proportion of a field's variance explained by the family.
    """

    def compute_moments(dataset_name: str, requests: DataFrame) -> DataFrame:
        moment_aggs = (
            F.struct(
                _mean(field).alias("mean"), F.var_pop(field).alias("variance")
            ).alias(field)
            for field in DOUBLE_COLUMNS
        )
        return (
            deduplicate_requests(requests, browser_family(), *DOUBLE_COLUMNS)
            .groupBy("family")
            .agg(F.count("*").alias("size"), *moment_aggs)
            .unpivot("size", list(DOUBLE_COLUMNS), "field", "moments")
            .select(F.lit(dataset_name).alias("dataset"), "field", "size", "moments.*")
        )

    family_moments = reduce(
        DataFrame.unionByName, (compute_moments(*item) for item in datasets.items())
    )
    size = F.col("size")
    field_window = Window.partitionBy("dataset", "field")
    # Subtract the minimum mean so that equal means give exactly zero, with no floating-point error.
    shifted = family_moments.withColumn(
        "mean", F.col("mean") - F.min("mean").over(field_window)
    )
    grand_mean = F.sum(size * F.col("mean")).over(field_window) / F.sum(size).over(
        field_window
    )
    centered = shifted.withColumn("deviation", F.col("mean") - grand_mean)

    n, k = F.sum(size), F.count("*")
    ss_between = F.sum(size * F.col("deviation") ** 2)
    ss_within = F.sum(size * F.col("variance"))
    return centered.groupBy("dataset", "field").agg(
        n.alias("count"),
        k.cast("int").alias("families"),
        F.try_divide(ss_between, ss_between + ss_within).alias("eta_squared"),
        F.try_divide(ss_between * (n - k), ss_within * (k - 1)).alias("f_statistic"),
    )


def distribution_drift(plain: DataFrame, salted: DataFrame) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov statistic per family and numeric field."""

    def prepare_sample(requests: DataFrame, is_plain: bool) -> DataFrame:
        deduped = deduplicate_requests(requests, browser_family(), *DOUBLE_COLUMNS)
        return deduped.drop("uuid").withColumn("is_plain", F.lit(is_plain))

    samples = materialize(
        prepare_sample(plain, True).unionByName(prepare_sample(salted, False))
    )
    unpivoted = samples.unpivot(
        ["family", "is_plain"], list(DOUBLE_COLUMNS), "field", "value"
    )
    ks_stats = ks_statistic(unpivoted, ["family", "field"], "value", F.col("is_plain"))
    return ks_stats.withColumnsRenamed(
        {"left_n": "plain_count", "right_n": "salted_count"}
    )


def _mean(field: str) -> Column:
    """Return the mean clamped to [min, max], so that it is exact for a constant field."""
    return F.least(F.greatest(F.avg(field), F.min(field)), F.max(field))
