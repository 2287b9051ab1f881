"""Plans that aggregate traffic by browser, search term and location."""

from pyspark.sql import DataFrame, SparkSession

from hitloom.intake import IngestPolicy
from hitloom.models.centres import find_traffic_centres
from hitloom.plans.shared_sql import (
    BROWSER,
    FAMILY,
    JSON_REQUESTS,
    VALID_COORDINATES,
    floor_to_sql,
)
from hitloom.plans.wiring import RunPaths
from hitloom.reports import browsers, geography, searches
from hitloom.sources.datasets import read_table, stream_table
from hitloom.streaming import counts, leaderboards


def browser_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running browser leaderboard over the JSON stream."""
    paths = RunPaths(spark, "browser-leaderboard")
    stream = stream_table(spark, data_dir, "json_topic")
    leaderboards.start_browser_leaderboard(
        stream, IngestPolicy("json"), paths.output, paths.schedule
    ).wait()
    return leaderboards.browser_board(spark, paths.output).read()


BROWSER_LEADERBOARD_STREAM_SQL = f"""
SELECT coalesce({BROWSER}, user_agent) AS browser, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share, rank() OVER (ORDER BY count(*) DESC) AS rank
FROM {JSON_REQUESTS} GROUP BY browser
"""


def sliding_browser_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream request count and mean price per browser family over 15-minute sliding windows."""
    paths = RunPaths(spark, "sliding-traffic")
    stream = stream_table(spark, data_dir, "requests")
    counts.start_sliding_traffic(stream, paths.output, paths.schedule).wait()
    return counts.sliding_traffic(spark, paths.output).read()


SLIDING_BROWSER_TRAFFIC_STREAM_SQL = f"""
SELECT window_start, family, count(*) AS count, avg(price) AS mean_price
FROM (SELECT {floor_to_sql("timestamp", 300)} - unnest([0, 300, 600]) AS window_start,
             {FAMILY} AS family, price FROM requests)
GROUP BY ALL
"""


def browser_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, distinct IPs and price by day and browser family, with all subtotals."""
    return browsers.traffic_rollup(read_table(spark, data_dir, "requests"))


BROWSER_TRAFFIC_ROLLUP_SQL = f"""
SELECT *, count / sum(count) OVER (
           PARTITION BY level, if(level = 'day_family', day_start, NULL)) AS share
FROM (SELECT ['day_family', 'day', 'family', 'total'][grouping(day_start, family) + 1] AS level,
             day_start, family, count(*) AS count, count(DISTINCT ip) AS distinct_ips,
             sum(price) AS price_sum
      FROM (SELECT *, {floor_to_sql("timestamp", 86400)} AS day_start, {FAMILY} AS family FROM requests)
      GROUP BY CUBE (day_start, family) HAVING count(*) > 0)
"""


def browser_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of each major version within Opera, Chrome and Firefox."""
    return browsers.version_share(read_table(spark, data_dir, "requests"))


BROWSER_VERSION_SHARE_SQL = f"""
SELECT day_start, family,
       nullif(regexp_extract(user_agent, family || '/([0-9]+)', 1), '') AS version,
       count(*) AS count, count(*) / sum(count(*)) OVER (PARTITION BY day_start, family) AS share
FROM (SELECT *, {floor_to_sql("timestamp", 86400)} AS day_start, {FAMILY} AS family FROM requests)
WHERE family <> 'other' GROUP BY day_start, family, version
"""


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct-client sketches per day and family and merge them to estimate rollups."""
    sketch_table = browsers.open_sketch_table(
        spark, RunPaths(spark, "client-sketches").output
    )
    browsers.add_client_sketches(read_table(spark, data_dir, "requests"), sketch_table)
    return browsers.estimate_distinct_clients(sketch_table.read())


def search_term_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the search terms in the salted requests, with their reach and mean price."""
    return searches.term_leaderboard(read_table(spark, data_dir, "salted_requests"))


def related_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search term, return the five terms with the highest audience overlap."""
    return searches.related_terms(read_table(spark, data_dir, "salted_requests"))


def geo_grid_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests on a one-degree grid, with each cell's mean price and top family."""
    return geography.grid_traffic(read_table(spark, data_dir, "requests"))


GEO_GRID_TRAFFIC_SQL = f"""
SELECT cell_lat, cell_lon, sum(n)::BIGINT AS count, sum(spent) / sum(n) AS mean_price,
       first(family ORDER BY n DESC, family) AS top_family, max(n) AS top_count
FROM (SELECT floor(latitude)::INT AS cell_lat, floor(longitude)::INT AS cell_lon,
             {FAMILY} AS family, count(*) AS n, sum(price) AS spent
      FROM requests WHERE {VALID_COORDINATES} GROUP BY ALL)
GROUP BY cell_lat, cell_lon
"""


def geo_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-traffic quarter-degree cells into regions (connected components)."""
    return geography.hotspot_regions(read_table(spark, data_dir, "requests"))


GEO_HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE
    busy AS (SELECT floor(4 * latitude)::INT AS cell_lat, floor(4 * longitude)::INT AS cell_lon,
                    count(DISTINCT uuid) AS count
             FROM requests WHERE {VALID_COORDINATES} GROUP BY ALL HAVING count >= 5),
    reached AS (
        SELECT cell_lat, cell_lon, count, cell_lat AS lat, cell_lon AS lon, count AS n FROM busy
        UNION
        SELECT reached.cell_lat, reached.cell_lon, reached.count, busy.*
        FROM reached JOIN busy ON busy.cell_lat BETWEEN lat - 1 AND lat + 1
                              AND busy.cell_lon BETWEEN lon - 1 AND lon + 1)
SELECT cell_lat, cell_lon, count,
       min(lat) AS region_lat, first(lon ORDER BY lat, lon) AS region_lon,
       count(*) AS region_cells, sum(n)::BIGINT AS region_count
FROM reached GROUP BY cell_lat, cell_lon, count
"""


def geo_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group request locations into eight clusters and return their centres."""
    return find_traffic_centres(read_table(spark, data_dir, "requests"))
