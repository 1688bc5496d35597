"""Report entry points. Each reads from the lake or export in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.lake import Export, Lake, open_tables
from tripmill.reports import demand, network, revenue, routes, sketches


def revenue_by_month_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips and revenue by pickup month and payment type."""
    tables = open_tables(spark, data_dir)
    return revenue.by_month_and_payment(
        tables["fact_trips"], tables["dim_payment_type"]
    )


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of trips, miles and revenue over month, vendor, payment type and rate code."""
    return revenue.cube(open_tables(spark, data_dir)["fact_trips"])


def charge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly revenue into fares, tips, tolls, taxes and surcharges."""
    return revenue.by_charge_type(open_tables(spark, data_dir)["silver_trips"])


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for every calendar day, with a moving average and a month-to-date total."""
    tables = open_tables(spark, data_dir)
    return revenue.daily_trend(tables["silver_trips"], tables["dim_date"])


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borough's monthly trips and revenue with the same month of the prior year."""
    tables = open_tables(spark, data_dir)
    return revenue.against_prior_year(tables["silver_trips"], tables["dim_zone"])


def tipping_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip statistics by payment type, rate code and day period."""
    return revenue.tip_statistics(open_tables(spark, data_dir)["fact_trips"])


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand and occupancy for each hour of the week."""
    return demand.by_hour_of_week(open_tables(spark, data_dir)["silver_trips"])


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full date dimension with daily pickup and drop-off counts, to reveal days never loaded."""
    tables = open_tables(spark, data_dir)
    return demand.by_dimension_member(
        tables["fact_trips"], tables["dim_date"], "date_key"
    )


def clock_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time dimension with per-minute pickup and drop-off counts, to reveal stuck clocks."""
    tables = open_tables(spark, data_dir)
    return demand.by_dimension_member(
        tables["fact_trips"], tables["dim_time"], "time_key"
    )


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones of each month."""
    tables = open_tables(spark, data_dir)
    return demand.busiest_zones(tables["silver_trips"], tables["dim_zone"])


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net flow per zone, showing taxi surpluses and shortages."""
    return demand.net_flow(open_tables(spark, data_dir)["silver_trips"])


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per day, a proxy for the required fleet size."""
    return demand.daily_peak(open_tables(spark, data_dir)["silver_trips"])


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origin-destination flows between boroughs by day period."""
    tables = open_tables(spark, data_dir)
    return routes.between_boroughs(tables["silver_trips"], tables["dim_zone"])


def route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 90th-percentile travel time and the median fare for each zone pair."""
    return routes.travel_times(open_tables(spark, data_dir)["silver_trips"])


def rush_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed and fare per mile during and outside rush hours."""
    tables = open_tables(spark, data_dir)
    return routes.speed_statistics(tables["silver_trips"], tables["dim_zone"])


def airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly traffic to and from each airport."""
    tables = open_tables(spark, data_dir)
    return routes.at_airports(tables["silver_trips"], tables["dim_zone"])


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's PageRank in the trip graph."""
    return network.rank_zones(open_tables(spark, data_dir)["silver_trips"])


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest travel time between zones, including pairs with no direct trips."""
    return network.fastest_paths(open_tables(spark, data_dir)["silver_trips"])


def approx_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distances and amounts in an export's landed trips in a single pass."""
    return sketches.profile_delivery(Export(spark, data_dir).scan("landed_trips"))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches, then use them to estimate distinct trips and routes per period."""
    sketch_table = Lake.temporary(spark).table("monthly_sketches")
    sketch_table.replace(
        sketches.sketch_months(open_tables(spark, data_dir)["stage_trips"])
    )
    return sketches.distinct_per_period(sketch_table.read())


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of fare, distance and duration per month and borough."""
    tables = open_tables(spark, data_dir)
    return sketches.trip_quantiles(tables["silver_trips"], tables["dim_zone"])


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes, whose share of all trips meets a minimum threshold."""
    return sketches.heavy_routes(open_tables(spark, data_dir)["silver_trips"])
