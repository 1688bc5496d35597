"""Feature engineering shared by the trip models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, hour, log1p

from tripmill.model import calendar
from tripmill.model.fields import ROUTE_COLUMNS
from tripmill.model.measures import zone


def _log_bucket(column: str, buckets_per_unit: int) -> Column:
    return floor(log1p(column) * buckets_per_unit)


def with_features(trips: DataFrame) -> DataFrame:
    """Add categorical features to valid trips. Buckets are log-scaled, so outliers add little cardinality."""
    return trips.withColumns(
        {
            **{name: zone(name) for name in ROUTE_COLUMNS},
            "hour": hour("pickup_datetime"),
            "is_weekend": calendar.is_weekend(col("pickup_datetime")),
            "distance_class": _log_bucket("trip_distance_miles", 2),
            "distance_band": _log_bucket("trip_distance_miles", 12),
            "has_distance": col("trip_distance_miles") > 0,
            "duration_band": _log_bucket("trip_duration_minutes", 4),
            "fare_band": _log_bucket("fare_amount", 3),
        }
    )
