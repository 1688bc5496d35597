"""Approximate reports based on sketches: fixed-size summaries built per task and then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    substring,
    when,
    xxhash64,
)

from tripmill.functions.numbers import integer_divide
from tripmill.model.gold import with_borough
from tripmill.model.measures import pickup_month, zone
from tripmill.model.staging import ZONE_RANGE
from tripmill.operators.rules import valid_rows
from tripmill.sources.scratch import materialize

# 2**14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
_ZONE_SLOTS = ZONE_RANGE[1] + 1


def _route_key() -> Column:
    return zone("pickup_location_id") * _ZONE_SLOTS + zone("dropoff_location_id")


def profile_delivery(landed: DataFrame) -> DataFrame:
    """Count finite values per month and double column, and estimate their cardinality, median and p99."""
    double_columns = [
        name for name, data_type in landed.dtypes if data_type == "double"
    ]
    values = landed.unpivot("source_month", double_columns, "column_name", "value")
    # NaN sorts above infinity, so one comparison excludes both. Adding 0 normalizes -0.0 to 0.0.
    values = values.withColumn(
        "value", when(F.abs("value") < float("inf"), col("value") + 0.0)
    )
    hll_sketch = hll_sketch_agg(
        when(isnotnull("value"), xxhash64("value")), _REGISTER_BITS
    )
    quantiles = percentile_approx("value", [0.5, 0.99], _RANK_ACCURACY)
    return values.groupBy("source_month", "column_name").agg(
        count("value").alias("value_rows"),
        hll_sketch_estimate(hll_sketch).alias("distinct_estimate"),
        quantiles[0].alias("median_estimate"),
        quantiles[1].alias("p99_estimate"),
    )


def sketch_months(staged: DataFrame) -> DataFrame:
    """Count valid records and build HLL sketches of their trips and routes per pickup month."""
    by_month = valid_rows(staged).groupBy(pickup_month())
    return by_month.agg(
        count("*").alias("valid_rows"),
        hll_sketch_agg("trip_id", _REGISTER_BITS).alias("trips"),
        hll_sketch_agg(_route_key(), _REGISTER_BITS).alias("routes"),
    )


def distinct_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips and routes per month, per year and overall, using only the sketches."""
    periods = array("year_month", substring("year_month", 1, 4), lit("ALL"))
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_estimate")
        for name in ("trips", "routes")
    )
    by_period = sketches.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("valid_rows").alias("valid_rows"), *estimates)


def trip_quantiles(trips: DataFrame, dim_zone: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, distance and duration per month and borough."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

    def summarize(measure: str) -> Column:
        values = percentile_approx(
            col(measure).cast("double"), list(quantiles.values()), _RANK_ACCURACY
        )
        return struct(
            lit(measure).alias("measure"),
            *(values[i].alias(name) for i, name in enumerate(quantiles)),
        )

    enriched = with_borough(
        trips.withColumn("zone", zone("pickup_location_id")), dim_zone, "zone"
    )
    summaries = array(
        *map(summarize, ("fare_amount", "trip_distance_miles", "trip_duration_minutes"))
    )
    stats = enriched.groupBy(pickup_month(), "borough").agg(
        count("*").alias("trips"), summaries.alias("summaries")
    )
    return stats.select("*", inline("summaries")).select(
        "year_month", "borough", "measure", "trips", *quantiles
    )


def heavy_routes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the routes whose share of all trips is at least `min_share`.

    There are at most 70,225 zone pairs, so one counter per route is already a fixed-size summary.
    The counts are exact, and the shuffle merges them by route rather than in a single task.
    """
    counts = materialize(trips.groupBy(_route_key().alias("route")).count())
    total_trips = counts.agg(F.sum("count")).first()[0] or 0
    return counts.filter(col("count") >= min_share * total_trips).select(
        integer_divide(col("route"), _ZONE_SLOTS).alias("pickup_location_id"),
        (col("route") % _ZONE_SLOTS).alias("dropoff_location_id"),
        col("count").alias("trips_estimate"),
        lit(total_trips).cast("long").alias("all_trips"),
    )
