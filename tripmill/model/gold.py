"""Gold layer: the trip fact table, the zone dimension and the star schema joins."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmill.functions.times import date_key, time_key
from tripmill.model.dictionaries import DICTIONARIES, UNKNOWN_CODE, CodeTables
from tripmill.model.fields import CHARGES
from tripmill.model.silver import UNKNOWN_LABEL, ZONE_FILE_COLUMNS
from tripmill.operators.joins import (
    DimensionRole,
    join_dimensions,
    resolve_dimension_key,
)

# Location IDs of the airport zones.
AIRPORT_ZONES = (1, 132, 138)


class ForeignKey(NamedTuple):
    """A fact column, the dimension key it references, and the attribute prefix for that dimension role."""

    column: str
    dimension: str
    key: str
    prefix: str = ""


FOREIGN_KEYS = (
    ForeignKey("pickup_date_key", "dim_date", "date_key", "pickup_"),
    ForeignKey("pickup_time_key", "dim_time", "time_key", "pickup_"),
    ForeignKey("dropoff_date_key", "dim_date", "date_key", "dropoff_"),
    ForeignKey("dropoff_time_key", "dim_time", "time_key", "dropoff_"),
    ForeignKey("pickup_location_id", "dim_zone", "location_id", "pickup_"),
    ForeignKey("dropoff_location_id", "dim_zone", "location_id", "dropoff_"),
    *(ForeignKey(lookup.key, lookup.dimension, lookup.key) for lookup in DICTIONARIES),
)
_ATTRIBUTES = ("pickup_datetime", "dropoff_datetime", "is_store_and_forward")
_MEASURES = (
    "passenger_count",
    "trip_distance_miles",
    "trip_duration_minutes",
    *CHARGES,
    "total_amount",
)
_LINEAGE = ("source_month", "source_file", "loaded_at")
FACT_COLUMNS = (
    "trip_id",
    *(fk.column for fk in FOREIGN_KEYS),
    *_ATTRIBUTES,
    *_MEASURES,
    *_LINEAGE,
)


def trip_facts(trips: DataFrame, codes: CodeTables) -> DataFrame:
    """Build the fact table, with one row per Silver trip.

    Date and time keys are computed rather than looked up, which avoids four joins. Date and zone
    keys missing from their dimension are left unchanged; the referential integrity checks report them.
    """
    key_columns = {}
    for role in ("pickup", "dropoff"):
        timestamp = col(f"{role}_datetime")
        key_columns[f"{role}_date_key"] = date_key(timestamp)
        key_columns[f"{role}_time_key"] = time_key(timestamp)
        key_columns[f"{role}_location_id"] = col(f"{role}_location_id").try_cast("long")
    facts = trips.withColumns(key_columns)
    for lookup in DICTIONARIES:
        facts = resolve_dimension_key(
            facts, codes[lookup.name], lookup.key, UNKNOWN_CODE
        )
    return facts.select(*FACT_COLUMNS)


def build_zone_dimension(zones: DataFrame) -> DataFrame:
    """Build the zone dimension from Silver zones, dropping lineage columns and adding an airport flag."""
    return zones.select(
        *ZONE_FILE_COLUMNS, col("location_id").isin(*AIRPORT_ZONES).alias("is_airport")
    )


def join_star_schema(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalize the fact table by joining its six dimensions on all nine foreign keys."""
    roles = [
        DimensionRole(fk.column, tables[fk.dimension], fk.key, fk.prefix)
        for fk in FOREIGN_KEYS
    ]
    return join_dimensions(tables["fact_trips"], roles)


def with_borough(
    df: DataFrame, dim_zone: DataFrame, zone_col: str, output_col: str = "borough"
) -> DataFrame:
    """Add the borough of the zone in `zone_col`, defaulting to `Unknown` for zones missing from the dimension."""
    boroughs = dim_zone.select("location_id", col("borough").alias(output_col))
    return join_dimensions(
        df, [DimensionRole(zone_col, boroughs, "location_id")]
    ).fillna({output_col: UNKNOWN_LABEL})
