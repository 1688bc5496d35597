"""Plausibility audits for anomalies that pass the data quality rules."""

import operator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    sequence,
    weekday,
    when,
)

from tripmill.functions.numbers import safe_divide, sum_if, total
from tripmill.model.dictionaries import UNKNOWN_CODE
from tripmill.model.measures import pickup_day, unexplained_amount
from tripmill.operators.joins import join_group_summary, resolve_dimension_key
from tripmill.operators.quantiles import (
    quantile_position,
    order_statistics,
    value_counts,
)
from tripmill.operators.rules import ISSUE_COLUMN
from tripmill.sources.scratch import materialize


def summarize_total_mismatches(fact: DataFrame) -> DataFrame:
    """Summarize how often and by how much totals differ from the sum of their charges, per month and vendor."""
    difference = col("difference")
    groups = fact.withColumn("difference", unexplained_amount()).groupBy(
        "source_month", "vendor_id"
    )
    return groups.agg(
        count("*").alias("trips"),
        count_if(difference > 0).alias("trips_over"),
        count_if(difference < 0).alias("trips_under"),
        total(difference).alias("net_difference"),
        total(F.abs(difference)).alias("absolute_difference"),
    )


def score_vendors(staged: DataFrame, vendors: DataFrame) -> DataFrame:
    """Count rejected, duplicate, store-and-forward and incomplete records per month and vendor."""
    # Duplicates of a trip share all these grouping keys, so each valid trip becomes exactly one row.
    record_counts = staged.groupBy(
        "source_month",
        "vendor_id",
        when(isnull(ISSUE_COLUMN), col("trip_id")).alias("trip_id"),
        "is_store_and_forward",
        isnull("passenger_count").alias("lacks_passengers"),
    ).count()
    is_valid = isnotnull("trip_id")
    metrics = {
        "records": F.sum("count"),
        "rejected_rows": sum_if(~is_valid, "count"),
        "duplicate_rows": sum_if(is_valid, col("count") - 1),
        "trips": count_if(is_valid),
        "rejected_share": safe_divide(sum_if(~is_valid, "count"), F.sum("count")),
        "forwarded_trips": count_if(is_valid & col("is_store_and_forward")),
        "trips_without_passengers": count_if(is_valid & col("lacks_passengers")),
    }
    groups = resolve_dimension_key(
        record_counts, vendors, "vendor_id", UNKNOWN_CODE
    ).groupBy("source_month", "vendor_id")
    scores = groups.agg(*(metric.alias(name) for name, metric in metrics.items()))
    return scores.join(vendors, "vendor_id", "left").select(
        "source_month", "vendor_id", "vendor_name", *metrics
    )


def flag_volume_anomalies(trips: DataFrame) -> DataFrame:
    """Classify each day's pickup count against the median for the same weekday over the previous four weeks."""
    daily_counts = materialize(
        trips.groupBy(pickup_day()).agg(count("*").alias("trips"))
    )
    date_spine = daily_counts.select(
        explode(sequence(F.min("date_day"), F.max("date_day"))).alias("date_day")
    )
    series = date_spine.join(daily_counts, "date_day", "left").fillna({"trips": 0})

    weekday_window = Window.partitionBy(weekday("date_day")).orderBy("date_day")
    lagged_counts = [lag("trips", weeks).over(weekday_window) for weeks in (1, 2, 3, 4)]
    median = (
        reduce(operator.add, lagged_counts)
        - least(*lagged_counts)
        - greatest(*lagged_counts)
    ) / 2
    actual = col("trips")
    baseline = col("usual_trips")
    status = (
        when(baseline.isNull(), "unknown")
        .when(actual < baseline / 2, "low")
        .when(actual > baseline * 2, "high")
    )
    return series.withColumn("usual_trips", median).withColumn(
        "verdict", status.otherwise("normal")
    )


def find_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare exceeds their group's upper quartile by more than three interquartile ranges.

    Trips are grouped by rate code and distance in whole miles. Quartiles are exact.
    """
    group_keys = ["rate_code_id", "whole_miles"]
    miles = floor("trip_distance_miles").cast("int").alias("whole_miles")
    fares = materialize(trips.select("trip_id", "rate_code_id", miles, "fare_amount"))
    quartile_positions = {
        "lower_quartile": quantile_position(1, 4),
        "upper_quartile": quantile_position(3, 4),
    }
    quartiles = order_statistics(
        value_counts(fares, group_keys, "fare_amount"),
        group_keys,
        "fare_amount",
        quartile_positions,
    )
    q1, q3 = (col(name) for name in quartile_positions)
    with_quartiles = join_group_summary(
        fares, quartiles, group_keys, spread_by=["trip_id"]
    )
    outliers = with_quartiles.filter(col("fare_amount") > q3 + 3 * (q3 - q1))
    return outliers.select(*fares.columns, q1, q3, col("size").alias("group_trips"))
