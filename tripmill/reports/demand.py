"""Reports on taxi demand by time and location."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    dense_rank,
    desc,
    explode,
    greatest,
    hour,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
)

from tripmill.functions.numbers import integer_divide, safe_divide
from tripmill.functions.times import wall_clock_seconds, floor_time
from tripmill.model import calendar
from tripmill.model.measures import (
    pickup_day,
    pickup_month,
    rolled_up_trips_and_revenue,
    trips_and_revenue,
    zone,
)
from tripmill.operators.conform import fill_defaults
from tripmill.operators.dedup import top_per_group
from tripmill.operators.sequences import peak_running_sum


def by_hour_of_week(trips: DataFrame) -> DataFrame:
    """Aggregate demand and occupancy for all 168 hours of the week. Occupancy ignores null passenger counts."""
    hourly = trips.groupBy(pickup_day(), hour("pickup_datetime").alias("hour")).agg(
        *trips_and_revenue(),
        F.sum(col("passenger_count").cast("double")).alias("passengers"),
        count("passenger_count").alias("counted"),
    )
    weekday_window = Window.partitionBy("day_of_week")
    hourly = hourly.withColumn("day_of_week", calendar.day_of_week(col("date_day")))
    hourly = hourly.withColumn(
        "nth_date", dense_rank().over(weekday_window.orderBy("date_day"))
    )
    totals = hourly.groupBy("day_of_week", "hour").agg(
        *rolled_up_trips_and_revenue(),
        safe_divide(F.sum("passengers"), F.sum("counted")).alias("mean_passengers"),
        F.max("nth_date").alias("nth_date"),
    )
    hour_of_week = col("step")
    spine = calendar.generate_spine(trips.sparkSession, 7 * 24).select(
        (integer_divide(hour_of_week, 24) + 1).cast("int").alias("day_of_week"),
        (hour_of_week % 24).alias("hour"),
    )
    return fill_defaults(
        spine.join(totals, spine.columns, "left"), {"trips": 0, "revenue": 0}
    ).select(
        *spine.columns,
        calendar.day_name(col("day_of_week")).alias("day_name"),
        calendar.day_period(col("hour")).alias("day_period"),
        calendar.is_rush_hour(col("hour")).alias("is_rush_hour"),
        "trips",
        "revenue",
        safe_divide("trips", F.max("nth_date").over(weekday_window)).alias(
            "trips_per_day"
        ),
        "mean_passengers",
    )


def by_dimension_member(fact: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Return every row of a role-playing dimension with its pickup and drop-off counts."""
    endpoints = fact.select(
        posexplode(array(f"pickup_{key}", f"dropoff_{key}")).alias("end", key)
    )
    count_exprs = {
        "pickups": count_if(col("end") == 0),
        "dropoffs": count_if(col("end") == 1),
    }
    counts = endpoints.groupBy(key).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return dimension.join(counts, key, "left").fillna(0, list(count_exprs))


def busiest_zones(trips: DataFrame, dim_zone: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` zones by pickup count for each month, breaking ties by lowest ID."""
    zones = trips.groupBy(
        pickup_month(), zone("pickup_location_id", "location_id")
    ).agg(*trips_and_revenue())
    zones = zones.withColumn(
        "share",
        safe_divide("trips", F.sum("trips").over(Window.partitionBy("year_month"))),
    )
    top_zones = top_per_group(
        zones, ["year_month"], [desc("trips"), "location_id"], top_n, "zone_rank"
    )
    return top_zones.join(dim_zone, "location_id", "left").select(
        "year_month",
        "zone_rank",
        "location_id",
        "zone_name",
        "borough",
        "trips",
        "revenue",
        "share",
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute drop-offs minus pickups per zone and hour, with a running total that resets at midnight."""
    event_structs = (
        struct(
            zone(f"{role}_location_id", "location_id"),
            floor_time(col(f"{role}_datetime"), 60).alias("hour_start"),
            lit(delta).alias("change"),
        )
        for role, delta in (("pickup", -1), ("dropoff", 1))
    )
    events = trips.select(inline(array(*event_structs)))
    hourly = events.groupBy("location_id", "hour_start").agg(
        count_if(col("change") < 0).alias("pickups"),
        count_if(col("change") > 0).alias("dropoffs"),
        F.sum("change").alias("net_flow"),
    )
    zone_day_window = Window.partitionBy(
        "location_id", col("hour_start").cast("date")
    ).orderBy("hour_start")
    return hourly.withColumn("net_flow_today", F.sum("net_flow").over(zone_day_window))


def daily_peak(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent trips and the time it is first reached.

    Trips that cross midnight are split at midnight so each day can be computed independently.
    """
    start = col("pickup_datetime")
    end = col("dropoff_datetime")
    first_day = start.cast("date")
    last_day = (end - F.expr("INTERVAL 1 MICROSECOND")).cast("date")
    trip_days = trips.select(
        start,
        end,
        explode(sequence(lit(0), date_diff(last_day, first_day))).alias("nights"),
    )
    day = date_add(first_day, "nights")
    event_structs = array(
        struct(
            greatest(start, day.cast("timestamp_ntz")).alias("instant"),
            lit(1).alias("delta"),
        ),
        struct(end.alias("instant"), lit(-1).alias("delta")),
    )
    events = trip_days.select(day.alias("date_day"), inline(event_structs))
    events = events.filter(col("instant").cast("date") == col("date_day"))
    peaks = peak_running_sum(
        events, "date_day", "instant", block=wall_clock_seconds(col("instant"))
    )
    return peaks.withColumnsRenamed({"arrivals": "active_trips", "peak": "peak_trips"})
