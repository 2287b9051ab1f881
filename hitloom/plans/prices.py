"""Plans that measure and model the synthetic correlations in the salted data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.formats import csv
from hitloom.models import browser, price
from hitloom.models.holdout import prepare_examples
from hitloom.models.segments import segment_requests
from hitloom.plans.shared_sql import CSV_REQUESTS, FAMILY
from hitloom.plans.wiring import RunPaths
from hitloom.reports import prices
from hitloom.sources.datasets import read_table, stream_table
from hitloom.streaming.scoring import open_scores_table, start_scoring

_SALTED = f"(SELECT DISTINCT *, {FAMILY} AS family FROM salted_requests)"
_FIELD_VALUES = f"""(
    UNPIVOT (SELECT DISTINCT *, {FAMILY} AS family, 'plain' AS dataset FROM requests
             UNION ALL SELECT *, 'salted' FROM {_SALTED})
    ON price, latitude, longitude INTO NAME field VALUE value)"""


def salted_browser_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price and latitude per browser family and count out-of-range requests."""
    return prices.browser_profile(read_table(spark, data_dir, "salted_requests"))


SALTED_BROWSER_PROFILE_SQL = f"""
SELECT family, count(*) AS count, avg(price) AS mean_price, median(price) AS median_price,
       stddev_samp(price) AS stddev_price, avg(latitude) AS mean_latitude,
       count(*) FILTER (price < low OR price >= high) AS price_outside,
       count(*) FILTER (latitude < south OR latitude > north) AS latitude_outside
FROM {_SALTED} JOIN (
    VALUES ('Opera', 270, 639, -45, 50), ('Chrome', 180, 459, -20, 10),
           ('Firefox', 90, 279, -20, 70), ('other', 0, 99, -89, 89)
) AS bands(family, low, high, south, north) USING (family)
GROUP BY family
"""


def price_histogram_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram per browser family directly from the valid CSV records."""
    records = csv.decode(read_table(spark, data_dir, "salted_csv"), F.col("csv_text"))
    return prices.price_histogram(records.filter(F.col("error").isNull()))


PRICE_HISTOGRAM_BY_BROWSER_SQL = f"""
SELECT *, sum(count) OVER (PARTITION BY family ORDER BY bucket)
          / sum(count) OVER (PARTITION BY family) AS cumulative_share
FROM (SELECT {FAMILY} AS family, floor(price / 10)::BIGINT AS bucket, count(*) AS count
      FROM {CSV_REQUESTS} GROUP BY ALL)
"""


def browser_effect_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric field's variance explained by browser, in plain and salted data."""
    plain, salted = (
        read_table(spark, data_dir, name) for name in ("requests", "salted_requests")
    )
    return prices.effect_sizes({"plain": plain, "salted": salted})


BROWSER_EFFECT_SIZES_SQL = f"""
SELECT dataset, field, n AS count, k::INT AS families, b / nullif(b + w, 0) AS eta_squared,
       b / nullif(k - 1, 0) / nullif(w / nullif(n - k, 0), 0) AS f_statistic
FROM (SELECT dataset, field, count(*) AS n, count(DISTINCT family) AS k,
             sum((own - overall) ^ 2) AS b, sum((value - own) ^ 2) AS w
      FROM (SELECT *, avg(value) OVER (PARTITION BY dataset, field, family) AS own,
                   avg(value) OVER (PARTITION BY dataset, field) AS overall FROM {_FIELD_VALUES})
      GROUP BY ALL)
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salted requests whose price is an IQR outlier within their browser family."""
    return prices.price_outliers(read_table(spark, data_dir, "salted_requests"))


PRICE_OUTLIERS_SQL = f"""
SELECT uuid, family, price, if(price < q1, 'low', 'high') AS side,
       q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
FROM {_SALTED} JOIN (
    SELECT family, list(price ORDER BY price)[(count(*) + 3) // 4] AS q1,
           list(price ORDER BY price)[(3 * count(*) + 3) // 4] AS q3
    FROM {_SALTED} GROUP BY family) USING (family)
WHERE price < low_fence OR price > high_fence
"""


def plain_vs_salted_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between plain and salted requests with the Kolmogorov-Smirnov statistic."""
    plain, salted = (
        read_table(spark, data_dir, name) for name in ("requests", "salted_requests")
    )
    return prices.distribution_drift(plain, salted)


PLAIN_VS_SALTED_DRIFT_SQL = f"""
SELECT family, field, plain_count::BIGINT AS plain_count, salted_count::BIGINT AS salted_count,
       max(abs(plain / plain_count - salted / salted_count)) AS distance
FROM (SELECT family, field,
             sum((dataset = 'plain')::INT) OVER whole AS plain_count,
             sum((dataset = 'salted')::INT) OVER whole AS salted_count,
             sum((dataset = 'plain')::INT) OVER (whole ORDER BY value) AS plain,
             sum((dataset = 'salted')::INT) OVER (whole ORDER BY value) AS salted
      FROM {_FIELD_VALUES} WINDOW whole AS (PARTITION BY family, field))
WHERE plain_count > 0 AND salted_count > 0 GROUP BY ALL
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price percentiles per browser family, with a bounded rank error."""
    return prices.approximate_percentiles(
        read_table(spark, data_dir, "salted_requests")
    )


def browser_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a browser family classifier on price and location; evaluate it on a holdout set."""
    requests = read_table(spark, data_dir, "salted_requests")
    return browser.train_and_evaluate(requests, RunPaths(spark, "browser-model").output)


def browser_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a browser model, then load it to score the CSV records as a stream."""
    paths = RunPaths(spark, "scoring")
    model_path = f"{paths.folder}/model"
    browser.BrowserModel.fit(
        prepare_examples(read_table(spark, data_dir, "salted_requests"))
    ).save(model_path)
    records = stream_table(spark, data_dir, "salted_csv")
    start_scoring(records, model_path, paths.output, paths.schedule).wait()
    return open_scores_table(spark, paths.output).read()


def price_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price regression on browser family and location; evaluate it on a holdout set."""
    requests = read_table(spark, data_dir, "salted_requests")
    return price.train_and_evaluate(requests, RunPaths(spark, "price-model").output)


def request_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the salted requests into four segments using only price and latitude."""
    requests = read_table(spark, data_dir, "salted_requests")
    return segment_requests(requests, RunPaths(spark, "segments").output)
