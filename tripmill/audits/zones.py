"""Audit a new version of the zone lookup before it replaces the current one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    current_timestamp,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from tripmill.model.fields import ROUTE_COLUMNS
from tripmill.model.measures import zone
from tripmill.model.silver import ZONE_LABELS, clean_zones


def diff_zone_lookup(
    current_df: DataFrame, new_lookup_df: DataFrame, trips_df: DataFrame
) -> DataFrame:
    """Return the zones that the raw `new_lookup_df` would add, remove, move to another borough or relabel.

    The zone dimension keeps no history (SCD Type 1), so a change affects every trip that ever
    started or ended in the zone. The `trips` column counts those trips.
    """
    proposed_df = clean_zones(
        new_lookup_df.withColumns(
            {"source_file": lit(""), "loaded_at": current_timestamp()}
        )
    )
    old_df = current_df.select("location_id", struct(*ZONE_LABELS).alias("old"))
    new_df = proposed_df.select("location_id", struct(*ZONE_LABELS).alias("new"))
    changed_df = old_df.join(new_df, "location_id", "full").filter(
        "old IS DISTINCT FROM new"
    )
    trip_zones_df = trips_df.select(
        explode(array_distinct(array(*map(zone, ROUTE_COLUMNS)))).alias("location_id")
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(col("old.borough") != col("new.borough"), "moved")
        .otherwise("relabelled")
    )
    return changed_df.join(
        trip_zones_df.groupBy("location_id").count(), "location_id", "left"
    ).select(
        "location_id",
        change_type.alias("change"),
        *(
            col(version)[label].alias(f"{version}_{label}")
            for version in ("old", "new")
            for label in ZONE_LABELS
        ),
        coalesce("count", lit(0)).alias("trips"),
    )
