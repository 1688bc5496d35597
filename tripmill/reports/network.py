"""Graph reports with zones as nodes and trip routes as edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tripmill.model.measures import zone
from tripmill.model.staging import ZONE_RANGE
from tripmill.operators.graphs import cheapest_paths, page_rank
from tripmill.operators.quantiles import LOWER_MEDIAN, order_statistics, value_counts
from tripmill.sources.scratch import materialize

_EDGE = ["source", "target"]


def _as_edges(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"source": zone("pickup_location_id"), "target": zone("dropoff_location_id")}
    )


def rank_zones(trips: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, weighting edges by trip count. Self-loops are excluded."""
    is_inter_zone = col("source") != col("target")
    edges = materialize(
        _as_edges(trips).groupBy(*_EDGE).agg(count_if(is_inter_zone).alias("weight"))
    )
    endpoints = edges.select("source", "weight", lit(0)).union(
        edges.select("target", lit(0), "weight")
    )
    by_node = endpoints.toDF("node", "trips_out", "trips_in").groupBy("node")
    degrees = by_node.agg(
        F.sum("trips_out").alias("trips_out"), F.sum("trips_in").alias("trips_in")
    )
    scores = page_rank(degrees.select("node"), edges.filter("weight > 0"))
    return degrees.join(scores, "node").withColumnRenamed("node", "location_id")


def fastest_paths(trips: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between zones over observed routes, weighted by median duration."""
    seconds = F.round(col("trip_duration_minutes") * 60).cast("long")
    inter_zone_trips = (
        _as_edges(trips)
        .filter(col("source") != col("target"))
        .withColumn("seconds", seconds)
    )
    duration_counts = value_counts(inter_zone_trips, _EDGE, "seconds")
    edges = materialize(
        order_statistics(duration_counts, _EDGE, "seconds", {"cost": LOWER_MEDIAN})
    )
    paths = cheapest_paths(edges, node_count=ZONE_RANGE[1] + 1)
    direct_routes = edges.select(*_EDGE, col("cost").alias("direct_seconds"))
    renames = {
        "source": "from_location_id",
        "target": "to_location_id",
        "cost": "best_seconds",
        "hops": "legs",
    }
    return paths.join(direct_routes, _EDGE, "left").withColumnsRenamed(renames)
