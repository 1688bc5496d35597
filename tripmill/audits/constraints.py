"""Detailed reports of not-null, referential integrity and accepted-value violations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripmill.lake import Tables
from tripmill.model.dictionaries import DICTIONARIES, CodeTables
from tripmill.model.fields import POSITION_COLUMNS, ROUTE_COLUMNS
from tripmill.model.gold import FOREIGN_KEYS
from tripmill.operators.checks import (
    check_accepted_values,
    check_not_null,
    check_relationships,
)
from tripmill.operators.rules import ISSUE_COLUMN

REQUIRED_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    *ROUTE_COLUMNS,
    "trip_distance_miles",
    "fare_amount",
    "total_amount",
)


def find_missing_values(staged: DataFrame) -> DataFrame:
    """Return one row per record for each null in a column that Silver requires."""
    return check_not_null(staged, REQUIRED_COLUMNS).select(
        "source_record_id", "column_name", *POSITION_COLUMNS, ISSUE_COLUMN
    )


def find_orphaned_keys(tables: Tables) -> DataFrame:
    """Return one row per fact row for each foreign key with no matching dimension row."""
    dimension_keys = {
        fk.column: tables[fk.dimension].select(fk.key) for fk in FOREIGN_KEYS
    }
    orphans = check_relationships(tables["fact_trips"], dimension_keys)
    return orphans.select("trip_id", "column_name", "missing_key", "source_month")


def find_unknown_codes(trips: DataFrame, codes: CodeTables) -> DataFrame:
    """Summarize Silver codes missing from the lookup tables, which the fact table maps to the unknown member."""
    accepted_values = {
        lookup.key: codes[lookup.name].select(lookup.key) for lookup in DICTIONARIES
    }
    unknown_codes = check_accepted_values(trips, accepted_values, by=["source_month"])
    return unknown_codes.groupBy("column_name", col("value").alias("code")).agg(
        F.sum("occurrences").alias("trips"),
        F.min("source_month").alias("first_month"),
        F.max("source_month").alias("last_month"),
    )
