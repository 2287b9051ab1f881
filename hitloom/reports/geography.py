"""Geographic traffic reports. Requests with out-of-range coordinates are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitloom.functions.browsers import browser_family
from hitloom.functions.geo import grid_cell, has_valid_coordinates
from hitloom.operators.components import connected_components
from hitloom.operators.dedupe import deduplicate_requests
from hitloom.operators.joins import salted_lookup_join
from hitloom.sources.scratch import checkpoint_dataframe

_CELL_COLUMNS = ("cell_lat", "cell_lon")


def grid_traffic(requests: DataFrame, cells_per_degree: int = 1) -> DataFrame:
    """Compute the request count, mean price and top browser family for each grid cell."""
    family_totals = (
        requests.filter(has_valid_coordinates())
        .groupBy(*grid_cell(cells_per_degree), browser_family())
        .agg(F.count("*").alias("requests"), F.sum("price").alias("price_sum"))
    )
    return family_totals.groupBy(*_CELL_COLUMNS).agg(
        F.sum("requests").alias("count"),
        (F.sum("price_sum") / F.sum("requests")).alias("mean_price"),
        F.min(F.struct(-F.col("requests"), "family"))["family"].alias("top_family"),
        F.max("requests").alias("top_count"),
    )


def hotspot_regions(
    requests: DataFrame, cells_per_degree: int = 4, min_requests: int = 5
) -> DataFrame:
    """Cluster adjacent cells with at least ``min_requests`` distinct requests into regions.

    Diagonal neighbors count as adjacent. Returns one row per qualifying cell. A region is
    identified by its minimum ``(cell_lat, cell_lon)``.
    """
    request_cells = deduplicate_requests(
        requests.filter(has_valid_coordinates()), *grid_cell(cells_per_degree)
    )
    # Cell IDs are row-major. The stride exceeds the grid width, so adjacency never wraps around.
    stride = 400 * cells_per_degree
    cell_id = F.col("cell_lat").cast("bigint") * stride + F.col("cell_lon")
    hot_cells = checkpoint_dataframe(
        request_cells.groupBy(*_CELL_COLUMNS)
        .count()
        .filter(F.col("count") >= min_requests)
        .withColumn("node", cell_id)
    )

    neighbor_ids = F.array(
        *(F.col("node") + offset for offset in (1, stride - 1, stride, stride + 1))
    )
    edges = hot_cells.select(
        F.col("node").alias("a"), F.explode(neighbor_ids).alias("b")
    ).join(hot_cells.select(F.col("node").alias("b")), "b", "left_semi")
    labeled_cells = hot_cells.join(connected_components(edges), "node", "left").select(
        *_CELL_COLUMNS, "count", "node", F.coalesce("label", "node").alias("region")
    )
    regions = labeled_cells.groupBy("region").agg(
        F.min(F.struct(*_CELL_COLUMNS))["cell_lat"].alias("region_lat"),
        F.min(F.struct(*_CELL_COLUMNS))["cell_lon"].alias("region_lon"),
        F.count("*").alias("region_cells"),
        F.sum("count").alias("region_count"),
    )
    return salted_lookup_join(
        labeled_cells, regions, ["region"], spread_by="node"
    ).drop("region", "node")
