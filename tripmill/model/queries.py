"""Views of each step of the data model, read from the lake or export in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.lake import open_tables
from tripmill.model import gold, staging
from tripmill.model.fields import (
    NUMBER_FIELDS,
    POSITION_COLUMNS,
    TIME_FIELDS,
    TRIP_COLUMNS,
)

_ROLE_ATTRIBUTES = (
    *("date_day", "day_name", "is_weekend"),
    *("time_label", "day_period", "is_rush_hour"),
    *("borough", "zone_name", "is_airport"),
)


def type_trip_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 numeric fields of each Bronze record and a flag for any failed cast."""
    typed = staging.parse_fields(
        open_tables(spark, data_dir)["bronze_trips"], NUMBER_FIELDS
    )
    numeric_columns = (field.name for field in NUMBER_FIELDS)
    return staging.flag_invalid_numbers(typed).select(
        *POSITION_COLUMNS, *numeric_columns, "has_invalid_numeric"
    )


def parse_trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup and dropoff timestamps of each Bronze record and the duration in minutes."""
    typed = staging.parse_fields(
        open_tables(spark, data_dir)["bronze_trips"], TIME_FIELDS
    )
    timestamp_columns = (field.name for field in TIME_FIELDS)
    return staging.with_duration(typed).select(
        *POSITION_COLUMNS, *timestamp_columns, "trip_duration_minutes"
    )


def standardize_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze record's standardized fields, content key and source position key."""
    trips = staging.standardize(open_tables(spark, data_dir)["bronze_trips"])
    return trips.select(*POSITION_COLUMNS, "trip_id", "source_record_id", *TRIP_COLUMNS)


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Bronze record with typed fields, keys and the first data quality rule it fails."""
    return open_tables(spark, data_dir)["stage_trips"]


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip to its dimensions, using date, time and zone for both pickup and dropoff."""
    role_columns = (
        f"{role}_{name}" for role in ("pickup", "dropoff") for name in _ROLE_ATTRIBUTES
    )
    lookup_columns = ("vendor_name", "payment_type_name", "rate_code_name")
    return gold.join_star_schema(open_tables(spark, data_dir)).select(
        "trip_id", *role_columns, *lookup_columns, "total_amount"
    )
