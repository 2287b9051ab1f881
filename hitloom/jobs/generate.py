"""Generate synthetic request datasets of any size.

Every field is derived from the seed and the row ID, so the same seed produces the same table on
any cluster, regardless of partitioning or task retries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions.draws import KeyedRandom
from hitloom.functions.urls import search_url
from hitloom.operators.joins import BROADCAST_LIMIT_BYTES, measure
from hitloom.operators.ranking import with_row_number
from hitloom.operators.salting import (
    normalize_browser,
    with_salted_latitude,
    with_salted_price,
)
from hitloom.schema import LATITUDE_RANGE, LONGITUDE_RANGE, REQUEST_COLUMNS

DEFAULT_SEED = 42
SALTED_EXPORT_ROWS = 100_000

# Unsalted requests: probability of a user agent, number of distinct search terms, and price scale.
_AGENT_PROBABILITY = 0.5
_SEARCHES = 32
_PRICE_SCALE = 40

_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class GeneratorConfig:
    """Settings to generate ``rows`` requests to ``host``, at rate ``per_second`` from ``start``."""

    rows: int
    seed: int = DEFAULT_SEED
    host: str = "shop.example"
    start: int = 1_700_000_000
    per_second: int = 1

    def __post_init__(self):
        if self.rows < 0 or self.per_second < 1:
            raise ValueError(
                "rows must not be negative, and per_second must be positive"
            )


def generate_requests(config: GeneratorConfig, agent_pool: DataFrame) -> DataFrame:
    """Generate requests with independent fields, sampling agents from ``agent_pool.user_agent``."""
    rng = KeyedRandom(config.seed, F.col("id"))
    fields = {
        "origin": search_url(
            config.host, rng.below("search", _SEARCHES).cast("string")
        ),
        "latitude": rng.between("latitude", *LATITUDE_RANGE),
        "price": rng.skewed("price", _PRICE_SCALE),
    }
    return (
        _generate_common_fields(config, rng, agent_pool)
        .withColumns(fields)
        .select(*REQUEST_COLUMNS)
    )


def generate_salted_requests(
    config: GeneratorConfig, agent_pool: DataFrame, words: DataFrame
) -> DataFrame:
    """Generate requests whose price and latitude depend on the browser.

    The browser replaces the raw user agent. Search terms are sampled from the non-empty values of
    ``words.word``.
    """
    rng = KeyedRandom(config.seed, F.col("id"))
    df = _generate_common_fields(config, rng, agent_pool)
    df = _with_random_choice(df, rng, words.filter(F.col("word") != ""), "word")
    df = df.withColumn("origin", search_url(config.host, F.col("word")))
    salted = with_salted_latitude(with_salted_price(df, config.seed), config.seed)
    return normalize_browser(salted).select(*REQUEST_COLUMNS)


def _generate_common_fields(
    config: GeneratorConfig, rng: KeyedRandom, agent_pool: DataFrame
) -> DataFrame:
    spark = agent_pool.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, config.rows // _ROWS_PER_TASK
    )
    df = _with_random_choice(
        spark.range(0, config.rows, 1, num_partitions), rng, agent_pool, "user_agent"
    )
    return df.withColumns(
        {
            "uuid": rng.uuid4("uuid"),
            "ip": rng.ipv4("ip"),
            "user_agent": F.when(
                rng.unit("has_agent") < _AGENT_PROBABILITY, F.col("user_agent")
            ),
            "timestamp": F.call_function("div", "id", F.lit(config.per_second))
            + config.start,
            "longitude": rng.between("longitude", *LONGITUDE_RANGE),
        }
    )


def _with_random_choice(
    df: DataFrame, rng: KeyedRandom, choices: DataFrame, column: str
) -> DataFrame:
    """Add ``column`` to each row by sampling uniformly from ``choices``, with replacement."""
    pool = choices.select(column)
    pool_size = measure(pool)
    if not pool_size.rows and not df.isEmpty():
        raise ValueError(f"there is no usable {column} to draw from")
    if pool_size.bytes <= BROADCAST_LIMIT_BYTES:
        row_number = F.row_number().over(Window.orderBy(column))
        indexed_pool = F.broadcast(
            pool.withColumn("_choice", row_number.cast("bigint"))
        )
    else:
        indexed_pool = with_row_number(pool, [column], "_choice")
    with_choice = df.withColumn("_choice", rng.below(column, pool_size.rows) + 1)
    return with_choice.join(indexed_pool, "_choice").drop("_choice")
