"""Entry points that run each model against the lake or export in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmill.lake import open_tables
from tripmill.learning import anomalies, trip_models, zones

# Default train/test split: train on the calendar's first year and evaluate on the rest.
SPLIT_DAY = date(2026, 1, 1)


def fare_model(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Return the actual and predicted fare for each trip on or after the split date."""
    return trip_models.predict_fares(
        open_tables(spark, data_dir)["silver_trips"], split
    )


def duration_model(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Return the actual and predicted duration for each trip on or after the split date."""
    return trip_models.predict_durations(
        open_tables(spark, data_dir)["silver_trips"], split
    )


def tip_model(spark: SparkSession, data_dir: str, split: date = SPLIT_DAY) -> DataFrame:
    """Return the generous-tip label and predicted probability for each card payment on or after the split date."""
    return trip_models.predict_generous_tips(
        open_tables(spark, data_dir)["silver_trips"], split
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, split: date = SPLIT_DAY
) -> DataFrame:
    """Return actual and predicted daily pickups per zone for the four weeks starting on the split date."""
    return zones.forecast_demand(open_tables(spark, data_dir)["silver_trips"], split)


def zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    return zones.cluster_zones(open_tables(spark, data_dir)["silver_trips"])


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and per-signal deviations for each valid trip."""
    return anomalies.score_anomalies(open_tables(spark, data_dir)["silver_trips"])
