"""Aliased column expressions for attributes and measures shared across reports."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour

from tripmill.functions.numbers import total
from tripmill.functions.times import year_month
from tripmill.model import calendar
from tripmill.model.fields import CHARGES


def pickup_month() -> Column:
    """Return the pickup month (`YYYY-MM`) as `year_month`."""
    return year_month(col("pickup_datetime")).alias("year_month")


def pickup_day() -> Column:
    """Return the pickup date as `date_day`."""
    return col("pickup_datetime").cast("date").alias("date_day")


def pickup_period() -> Column:
    """Return the pickup's six-hour period of the day as `day_period`."""
    return calendar.day_period(hour("pickup_datetime")).alias("day_period")


def pickup_in_rush_hour() -> Column:
    """Return an `is_rush_hour` flag for the pickup time."""
    return calendar.is_rush_hour(hour("pickup_datetime")).alias("is_rush_hour")


def zone(column: str, name: str | None = None) -> Column:
    """Cast a valid trip's zone ID to bigint to match the zone dimension's key type."""
    return col(column).cast("long").alias(name or column)


def unexplained_amount() -> Column:
    """Return `total_amount` minus the sum of the nine charge columns."""
    return col("total_amount") - reduce(operator.add, map(col, CHARGES))


def trips_and_revenue() -> tuple[Column, Column]:
    """Return the `trips` and `revenue` aggregates for trip-level rows."""
    return count("*").alias("trips"), total("total_amount").alias("revenue")


def rolled_up_trips_and_revenue() -> tuple[Column, Column]:
    """Return aggregates that roll up pre-aggregated `trips` and `revenue` columns."""
    return F.sum("trips").alias("trips"), total("revenue").alias("revenue")
