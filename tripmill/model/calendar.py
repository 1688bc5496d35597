"""Generated date and time dimensions, at day and minute grain respectively."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    element_at,
    floor,
    format_string,
    lit,
    month,
    quarter,
    weekofyear,
    year,
)

from tripmill.functions.times import date_key, year_month

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2026, 12, 31)

# Spanish labels used in Gold: months, weekdays starting on Monday, and six-hour periods of the day.
MONTH_NAMES = "Enero Febrero Marzo Abril Mayo Junio Julio Agosto Septiembre Octubre Noviembre Diciembre".split()
DAY_NAMES = "Lunes Martes Miércoles Jueves Viernes Sábado Domingo".split()
DAY_PERIODS = "Madrugada Mañana Tarde Noche".split()
# Rush hours apply to every day of the week.
RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)


def _label_at(labels: Sequence[str], position: Column) -> Column:
    return element_at(lit(list(labels)), position.cast("int"))


def day_of_week(day: Column) -> Column:
    """Return the ISO weekday (1 = Monday, 7 = Sunday)."""
    return F.weekday(day) + 1


def day_name(weekday: Column) -> Column:
    """Return the Spanish name of an ISO weekday."""
    return _label_at(DAY_NAMES, weekday)


def is_weekend(day: Column) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return day_of_week(day) >= 6


def day_period(hour: Column) -> Column:
    """Return the label of the six-hour period that contains `hour`."""
    return _label_at(DAY_PERIODS, floor(hour / 6) + 1)


def is_rush_hour(hour: Column) -> Column:
    """Return whether an hour of the day is a rush hour."""
    return hour.isin(*RUSH_HOURS)


def generate_spine(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate a `step` column from 0 to `num_rows` - 1, in a single partition so it is written as one file."""
    return spark.range(num_rows, numPartitions=1).select(
        col("id").cast("int").alias("step")
    )


def dim_date(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Build the date dimension, with one row per day in the inclusive range. Weekdays and weeks follow ISO 8601."""
    if end_date < start_date:
        raise ValueError(
            f"the calendar ends on {end_date}, before it starts on {start_date}"
        )
    day = date_add(lit(start_date), "step")
    return generate_spine(spark, (end_date - start_date).days + 1).select(
        date_key(day).alias("date_key"),
        day.alias("date_day"),
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        _label_at(MONTH_NAMES, month(day)).alias("month_name"),
        year_month(day).alias("year_month"),
        F.day(day).alias("day_of_month"),
        day_of_week(day).alias("day_of_week"),
        day_name(day_of_week(day)).alias("day_name"),
        weekofyear(day).alias("week_of_year"),
        is_weekend(day).alias("is_weekend"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension, with one row per minute of the day and an HHMM integer key."""
    hour = floor(col("step") / 60).cast("int")
    minute = col("step") % 60
    return generate_spine(spark, 24 * 60).select(
        (hour * 100 + minute).cast("long").alias("time_key"),
        hour.alias("hour"),
        minute.alias("minute"),
        format_string("%02d:%02d", hour, minute).alias("time_label"),
        day_period(hour).alias("day_period"),
        is_rush_hour(hour).alias("is_rush_hour"),
    )
