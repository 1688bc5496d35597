"""Staging layer: cast, standardize, key and validate Bronze records, with one output row per input row."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, least

from tripmill.functions.records import parse_variant
from tripmill.functions.text import digest
from tripmill.functions.times import duration_minutes, year_month
from tripmill.model.fields import (
    DEFAULTS,
    LINEAGE_COLUMNS,
    NUMBER_FIELDS,
    POSITION_COLUMNS,
    SENTINELS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    TRIP_KEY,
)
from tripmill.operators import conform
from tripmill.operators.rules import ISSUE_COLUMN, classify_rows
from tripmill.session import built_once

# Validation thresholds for a plausible trip.
ZONE_RANGE = (1, 265)
MAX_MINUTES = 1440
MAX_MILES = 500

RECORD_ID = "source_record_id"
STAGED_COLUMNS = (
    "trip_id",
    RECORD_ID,
    *TRIP_COLUMNS,
    "trip_duration_minutes",
    "has_invalid_numeric",
    *LINEAGE_COLUMNS,
    ISSUE_COLUMN,
)


def _is_invalid_zone(column: str) -> Column:
    return isnull(column) | ~col(column).between(*ZONE_RANGE)


# Reject reasons, in order of precedence. Column expressions need an active SparkSession,
# so each condition is built lazily.
_RULES: dict[str, Callable[[], Column]] = {
    "invalid_numeric": lambda: col("has_invalid_numeric"),
    "missing_timestamp": lambda: isnull("pickup_datetime") | isnull("dropoff_datetime"),
    "pickup_outside_source_month": lambda: year_month(col("pickup_datetime"))
    != col("source_month"),
    "non_positive_duration": lambda: col("dropoff_datetime") <= col("pickup_datetime"),
    "duration_over_24h": lambda: col("trip_duration_minutes") > MAX_MINUTES,
    "invalid_location": lambda: _is_invalid_zone("pickup_location_id")
    | _is_invalid_zone("dropoff_location_id"),
    "invalid_distance": lambda: isnull("trip_distance_miles")
    | (col("trip_distance_miles") < 0),
    "distance_over_500_miles": lambda: col("trip_distance_miles") > MAX_MILES,
    "missing_amount": lambda: isnull("fare_amount") | isnull("total_amount"),
    "negative_amount": lambda: least("fare_amount", "total_amount") < 0,
}
REJECT_REASONS = tuple(_RULES)


@built_once
def quality_rules() -> Mapping[str, Column]:
    """Map each reject reason to its failure condition on the staged columns."""
    return {reason: build_condition() for reason, build_condition in _RULES.items()}


def open_records(bronze: DataFrame) -> DataFrame:
    """Parse each raw record into the VARIANT column `record` so SQL can query any key. Keep lineage columns."""
    return bronze.select(
        parse_variant(col("raw_record")).alias("record"), *LINEAGE_COLUMNS
    )


def parse_fields(
    bronze: DataFrame, fields: Sequence[conform.Field] = TRIP_FIELDS
) -> DataFrame:
    """Replace `raw_record` with typed columns and cast failure flags. Defaults are not applied yet."""
    return conform.convert_fields(
        conform.extract_fields(bronze, "raw_record", fields), fields
    )


def with_raw_total(bronze: DataFrame) -> DataFrame:
    """Add the typed `total_amount`, used as a control total for loads, and keep `raw_record`."""
    fields = [field for field in TRIP_FIELDS if field.name == "total_amount"]
    typed = parse_fields(bronze.withColumn("_record", col("raw_record")), fields)
    return typed.withColumnRenamed("_record", "raw_record").select(
        *bronze.columns, "total_amount"
    )


def flag_invalid_numbers(df: DataFrame) -> DataFrame:
    """Add `has_invalid_numeric`. Call this before filling defaults, which would mask failed casts."""
    return conform.flag_failed_casts(df, NUMBER_FIELDS, "has_invalid_numeric")


def with_duration(df: DataFrame) -> DataFrame:
    """Add `trip_duration_minutes`."""
    minutes = duration_minutes(col("pickup_datetime"), col("dropoff_datetime"))
    return df.withColumn("trip_duration_minutes", minutes)


@built_once
def record_id() -> dict[str, Column]:
    """Derive `source_record_id` from the source position. It is cheaper to recompute than to shuffle or materialize."""
    return {RECORD_ID: digest([col(name).cast("string") for name in POSITION_COLUMNS])}


def standardize(bronze: DataFrame) -> DataFrame:
    """Cast the fields, replace sentinels with null, fill defaults and add both keys.

    `trip_id` identifies the content regardless of its raw formatting. `source_record_id` identifies
    the position in the source file, so identical invalid records remain distinct.
    """
    typed = with_duration(flag_invalid_numbers(parse_fields(bronze)))
    typed = conform.prevent_filter_pushdown(
        typed, stored=[name for name in bronze.columns if name != "raw_record"]
    )
    trips = conform.fill_defaults(conform.sentinel_to_null(typed, SENTINELS), DEFAULTS)
    trips = conform.with_content_key(trips, TRIP_KEY, "trip_id")
    return trips.withColumns(record_id())


def stage(bronze: DataFrame) -> DataFrame:
    """Standardize every record and set `dq_issue` to the first rule it fails."""
    return classify_rows(standardize(bronze), quality_rules()).select(*STAGED_COLUMNS)


def with_record_id(staged: DataFrame) -> DataFrame:
    """Restore `source_record_id` on staged rows from which it was dropped."""
    return staged.withColumns(record_id()).select(*STAGED_COLUMNS)
