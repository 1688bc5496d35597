"""Zone-level models: clustering by hourly demand profile and demand forecasting."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    date_diff,
    explode,
    lit,
    sequence,
    sqrt,
    transform,
    weekday,
)

from tripmill.model.measures import pickup_day, zone
from tripmill.sources.scratch import materialize

_HOURS = range(24)
_CLUSTERING_SEEDS = range(50)
# The age in days at which the recency weight drops to one half.
_RECENCY_DECAY_DAYS = 180


def _assign_clusters(zones: DataFrame, n_clusters: int) -> DataFrame:
    """Add a `cluster` column by running k-means to convergence."""
    if zones.select("profile").distinct().count() <= n_clusters:
        return zones.withColumn("cluster", col("profile"))
    zones = zones.withColumn("features", array_to_vector(col("profile")))
    # A poor initialization can leave a cluster empty, so retry with the next seed.
    for seed in _CLUSTERING_SEEDS:
        model = KMeans(
            predictionCol="cluster", k=n_clusters, seed=seed, tol=1e-12, maxIter=1000
        ).fit(zones)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(zones)
    raise RuntimeError(f"found no split into {n_clusters} non-empty clusters")


def cluster_zones(trips: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Cluster pickup zones by their distribution of pickups over the hours of the day."""
    hourly_counts = array(*(count_if(col("hour") == hour) for hour in _HOURS))
    pickups = trips.select(
        zone("pickup_location_id", "location_id"),
        F.hour("pickup_datetime").alias("hour"),
    )
    zone_counts = pickups.groupBy("location_id").agg(
        F.count("*").alias("trips"), hourly_counts.alias("hourly")
    )
    profiles = zone_counts.withColumn(
        "profile", transform("hourly", lambda count: count / col("trips"))
    )
    # Sort so that a given seed picks the same initial centroids on every run.
    zones = materialize(profiles.orderBy("location_id"))

    cluster_window = Window.partitionBy("cluster")
    offsets = (
        col("profile")[hour] - avg(col("profile")[hour]).over(cluster_window)
        for hour in _HOURS
    )
    return _assign_clusters(zones, n_clusters).select(
        "location_id",
        "trips",
        (array_position("hourly", array_max("hourly")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.min("location_id").over(cluster_window).alias("cluster_id"),
        sqrt(sum(offset**2 for offset in offsets)).alias("distance"),
    )


def _recency_weight(start: date) -> Column:
    return 1 / (1 + date_diff(lit(start), "date_day") / _RECENCY_DECAY_DAYS)


def _citywide_weekday_levels(history: DataFrame, start: date) -> DataFrame:
    """Return the recency-weighted mean of citywide daily pickups per weekday, including days with none.

    The citywide level changes faster than the zone shares do, so its recency weights are squared.
    """
    daily_totals = history.groupBy("date_day").agg(F.sum("pickups").alias("pickups"))
    date_spine = daily_totals.select(
        explode(sequence(F.min("date_day"), lit(start - timedelta(days=1)))).alias(
            "date_day"
        )
    )
    series = date_spine.join(daily_totals, "date_day", "left").fillna({"pickups": 0})
    weight = _recency_weight(start) ** 2
    level = F.sum(weight * col("pickups")) / F.sum(weight)
    return series.groupBy(weekday("date_day").alias("weekday")).agg(
        level.alias("level")
    )


def forecast_demand(trips: DataFrame, start: date, horizon_days: int = 28) -> DataFrame:
    """Return forecast and actual daily pickups from `start` onward for each zone with history.

    A single zone's daily count is mostly noise, so the forecast is the citywide level for the
    weekday multiplied by the zone's historical share of pickups. Both are weighted by recency.
    """
    keys = [zone("pickup_location_id", "location_id"), pickup_day()]
    daily = materialize(trips.groupBy(*keys).agg(F.count("*").alias("pickups")))
    history = daily.filter(col("date_day") < lit(start))

    zone_weights = history.groupBy("location_id").agg(
        F.sum(col("pickups") * _recency_weight(start)).alias("weight")
    )
    horizon = sequence(lit(start), lit(start + timedelta(days=horizon_days - 1)))
    zone_days = zone_weights.withColumn("date_day", explode(horizon)).withColumn(
        "weekday", weekday("date_day")
    )
    share = col("weight") / F.sum("weight").over(Window.partitionBy("date_day"))
    joined = zone_days.join(
        _citywide_weekday_levels(history, start), "weekday", "left"
    ).join(daily, ["location_id", "date_day"], "left")
    return joined.fillna({"pickups": 0, "level": 0}).select(
        "location_id",
        "date_day",
        col("pickups").alias("actual_trips"),
        (col("level") * share).alias("predicted_trips"),
    )
