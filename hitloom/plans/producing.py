"""Producer-side plans that generate, salt, publish and export requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family
from hitloom.jobs import generate, publish
from hitloom.operators import salting
from hitloom.operators.messages import decode_valid_messages
from hitloom.plans.shared_sql import BROWSER, FIELDS, JSON_LOG, JSON_REQUESTS
from hitloom.plans.wiring import RunPaths, to_hex
from hitloom.schema import REQUEST_COLUMNS
from hitloom.sources.csv_files import export_csv, read_csv_export
from hitloom.sources.datasets import read_table, stream_table
from hitloom.sources.topics import FileTopic
from hitloom.streaming.landing import start_publishing


def generate_and_publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many plain requests as are stored, publish them as JSON, and read them back."""
    config = generate.GeneratorConfig(
        rows=read_table(spark, data_dir, "requests").count()
    )
    requests = generate.generate_requests(
        config, read_table(spark, data_dir, "agent_pool")
    )
    topic = FileTopic(f"{RunPaths(spark, 'generate').folder}/requests-json")
    publish.publish_requests(requests, topic, "json")
    return _read_published_requests(spark, topic).drop("msg_value")


def generate_salted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a clean salted dataset with the same row count as the stored one."""
    return _generate_salted_requests(
        spark, data_dir, read_table(spark, data_dir, "salted_requests").count()
    )


def salted_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate salted data from the agent pool and search words, export it, and read it back."""
    export_dir = RunPaths(spark, "salted-export").output
    export_csv(
        _generate_salted_requests(spark, data_dir, generate.SALTED_EXPORT_ROWS),
        export_dir,
    )
    return read_csv_export(spark, export_dir)


def publish_requests_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored requests as JSON and read the messages back."""
    topic = FileTopic(f"{RunPaths(spark, 'publish').folder}/requests-json")
    publish.publish_requests(read_table(spark, data_dir, "requests"), topic, "json")
    return _read_published_requests(spark, topic)


def publish_requests_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored requests into an Avro topic and read the messages back."""
    paths = RunPaths(spark, "publish")
    topic = FileTopic(f"{paths.folder}/requests-avro")
    start_publishing(
        stream_table(spark, data_dir, "requests"), topic, paths.schedule, "avro"
    ).wait()
    key = F.col("key").cast("string").alias("msg_key")
    return topic.read(spark).select(key, to_hex("value"))


def republish_lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored requests missing from the JSON topic to a repair topic and return them."""
    repair_topic = FileTopic(
        f"{RunPaths(spark, 'republish').folder}/requests-json-repairs"
    )
    requests, log = (
        read_table(spark, data_dir, name) for name in ("requests", "json_topic")
    )
    publish.republish_missing_requests(requests, log, repair_topic, "json")
    return _read_published_requests(spark, repair_topic).select(*REQUEST_COLUMNS)


REPUBLISH_LOST_REQUESTS_SQL = f"""
SELECT DISTINCT {FIELDS} FROM requests ANTI JOIN {JSON_REQUESTS} USING (uuid)
WHERE timestamp BETWEEN (SELECT min(arrival) FROM {JSON_LOG})
                    AND (SELECT max(arrival) FROM {JSON_LOG})
"""


def export_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored requests as CSV and read them back."""
    export_dir = RunPaths(spark, "export").output
    export_csv(read_table(spark, data_dir, "requests"), export_dir)
    return read_csv_export(spark, export_dir)


EXPORT_REQUESTS_CSV_SQL = (
    "SELECT * REPLACE (nullif(user_agent, '') AS user_agent) FROM requests"
)


def normalize_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored requests with each recognized user agent replaced by its browser name."""
    return salting.normalize_browser(read_table(spark, data_dir, "requests"))


NORMALIZE_BROWSER_SQL = f"""
SELECT * REPLACE (coalesce({BROWSER}, user_agent) AS user_agent) FROM requests
"""


def salt_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stored request's price from its browser's price distribution."""
    requests = read_table(spark, data_dir, "requests")
    salted = salting.with_salted_price(requests, generate.DEFAULT_SEED)
    return salted.select("uuid", browser_family(), "price")


def salt_latitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stored request's latitude from its browser's latitude range."""
    requests = read_table(spark, data_dir, "requests")
    salted = salting.with_salted_latitude(requests, generate.DEFAULT_SEED)
    return salted.select("uuid", browser_family(), "latitude", "longitude")


def _generate_salted_requests(
    spark: SparkSession, data_dir: str, rows: int
) -> DataFrame:
    agents, words = (
        read_table(spark, data_dir, name) for name in ("agent_pool", "search_words")
    )
    return generate.generate_salted_requests(
        generate.GeneratorConfig(rows), agents, words
    )


def _read_published_requests(spark: SparkSession, topic: FileTopic) -> DataFrame:
    messages = decode_valid_messages(topic.read(spark), "json", strict=True)
    string_columns = (F.col(name).cast("string") for name in ("msg_key", "msg_value"))
    return messages.select(*string_columns, *REQUEST_COLUMNS)
