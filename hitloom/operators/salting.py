"""Salt requests with synthetic prices and latitudes that depend on the browser.

Salting here means injecting known correlations for analyses and models to detect. The random values
are keyed on the request's uuid, so duplicates stay identical and reruns are deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family, browser_name, case_by_family
from hitloom.functions.draws import KeyedRandom


def normalize_browser(requests: DataFrame) -> DataFrame:
    """Replace each recognized user agent with its browser name, leaving the others unchanged."""
    user_agent = F.col("user_agent")
    return requests.withColumn(
        "user_agent", F.coalesce(browser_name(user_agent), user_agent)
    )


def with_salted_price(requests: DataFrame, seed: int) -> DataFrame:
    """Resample ``price`` from the browser family's price distribution.

    The price is the family's minimum plus a random fraction of a random integer below its scale.
    That product is right-skewed, and the families' price ranges overlap intentionally.
    """
    rng = KeyedRandom(seed, F.col("uuid"))
    price = case_by_family(
        browser_family(),
        lambda family: family.price_low + rng.skewed("price", family.price_scale),
    )
    return requests.withColumn("price", price)


def with_salted_latitude(requests: DataFrame, seed: int) -> DataFrame:
    """Resample ``latitude`` uniformly from the browser family's latitude range."""
    rng = KeyedRandom(seed, F.col("uuid"))
    latitude = case_by_family(
        browser_family(),
        lambda family: rng.between(
            "latitude", family.latitude_low, family.latitude_high
        ),
    )
    return requests.withColumn("latitude", latitude)
