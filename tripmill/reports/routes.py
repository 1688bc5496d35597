"""Reports on routes and travel times.

Trips are pre-aggregated by zone, so dimension joins process a bounded number of rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, explode, lit, when

from tripmill.functions.numbers import MONEY_TYPE, safe_divide, total
from tripmill.model import calendar
from tripmill.model.fields import ROUTE_COLUMNS
from tripmill.model.gold import with_borough
from tripmill.model.measures import (
    pickup_in_rush_hour,
    pickup_month,
    pickup_period,
    rolled_up_trips_and_revenue,
    trips_and_revenue,
    zone,
)
from tripmill.operators.quantiles import (
    LOWER_MEDIAN,
    quantile_position,
    order_statistics,
    value_counts,
)


def between_boroughs(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Aggregate trips by pickup borough, drop-off borough and day period."""
    routes = trips.groupBy(*map(zone, ROUTE_COLUMNS), pickup_period()).agg(
        *trips_and_revenue(), F.sum("trip_distance_miles").alias("miles")
    )
    for role in ("pickup", "dropoff"):
        routes = with_borough(
            routes, dim_zone, f"{role}_location_id", f"{role}_borough"
        )
    flows = routes.groupBy("pickup_borough", "dropoff_borough", "day_period").agg(
        *rolled_up_trips_and_revenue(),
        safe_divide(F.sum("miles"), F.sum("trips")).alias("mean_miles"),
    )
    origin_total = F.sum("trips").over(
        Window.partitionBy("pickup_borough", "day_period")
    )
    return flows.withColumn("share_of_origin", safe_divide("trips", origin_total))


def travel_times(trips: DataFrame) -> DataFrame:
    """Compute the exact median and 90th-percentile duration and median fare by route and rush-hour flag."""
    route_keys = [*ROUTE_COLUMNS, "is_rush_hour"]
    measures = trips.select(
        *map(zone, ROUTE_COLUMNS),
        pickup_in_rush_hour(),
        "trip_duration_minutes",
        "fare_amount",
    )
    keys = [*route_keys, "measure"]
    counts = value_counts(
        measures.unpivot(route_keys, None, "measure", "value"), keys, "value"
    )
    quantiles = order_statistics(
        counts, keys, "value", {"median": LOWER_MEDIAN, "p90": quantile_position(9, 10)}
    )
    is_fare = col("measure") == "fare_amount"
    return quantiles.groupBy(*route_keys).agg(
        F.max("size").alias("trips"),
        F.max(when(~is_fare, col("median"))).alias("median_minutes"),
        F.max(when(~is_fare, col("p90"))).alias("p90_minutes"),
        F.max(when(is_fare, col("median"))).cast(MONEY_TYPE).alias("median_fare"),
    )


def speed_statistics(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Compute speed and fare per mile by pickup borough, weekend flag and rush-hour flag.

    Only trips with positive distance and duration are included.
    """
    moving_trips = trips.filter(
        (col("trip_distance_miles") > 0) & (col("trip_duration_minutes") > 0)
    )
    is_weekend = calendar.is_weekend(col("pickup_datetime")).alias("is_weekend")
    zone_totals = moving_trips.groupBy(
        zone("pickup_location_id"), is_weekend, pickup_in_rush_hour()
    ).agg(
        count("*").alias("trips"),
        F.sum("trip_distance_miles").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
        F.sum("fare_amount").alias("fares"),
    )
    by_borough = with_borough(zone_totals, dim_zone, "pickup_location_id").groupBy(
        "borough", "is_weekend", "is_rush_hour"
    )
    return by_borough.agg(
        F.sum("trips").alias("trips"),
        total("miles").alias("miles"),
        (60 * safe_divide(F.sum("miles"), F.sum("minutes"))).alias("miles_per_hour"),
        safe_divide(F.sum("fares"), F.sum("miles")).alias("fare_per_mile"),
    )


def at_airports(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Aggregate monthly trips, revenue and fees by airport and direction. A trip may count in both directions."""
    zone_by_direction = create_map(
        lit("from"), zone("pickup_location_id"), lit("to"), zone("dropoff_location_id")
    )
    endpoints = trips.select(
        "*", explode(zone_by_direction).alias("direction", "location_id")
    )
    keys = ["year_month", "location_id", "direction"]
    traffic = endpoints.groupBy(pickup_month(), "location_id", "direction").agg(
        *trips_and_revenue(),
        total("airport_fee_amount").alias("airport_fees"),
        count_if(col("airport_fee_amount") == 0).alias("trips_without_fee"),
        safe_divide(F.sum("trip_duration_minutes"), count("*")).alias("mean_minutes"),
    )
    airports = dim_zone.filter("is_airport")
    return traffic.join(airports, "location_id").select(
        *keys, "zone_name", *traffic.columns[len(keys) :]
    )
