"""Silver layer: clean trips, quarantined records and the zone lookup table."""

from pyspark.sql import DataFrame

from tripmill.model.fields import LOAD_ORDER
from tripmill.model.staging import RECORD_ID, record_id
from tripmill.operators.conform import normalize_labels, parse_key_or_drop
from tripmill.operators.dedup import dedup_keep_first, dedup_keep_latest
from tripmill.operators.rules import valid_rows

ZONE_LABELS = ("borough", "zone_name", "service_zone")
ZONE_FILE_COLUMNS = ("location_id", *ZONE_LABELS)

# Placeholders for a missing label in the zone file, and the value Silver normalizes them to.
MISSING_LABELS = ("N/A",)
UNKNOWN_LABEL = "Unknown"


def clean_trips(staged: DataFrame) -> DataFrame:
    """Deduplicate valid trips, keeping the first loaded row. A rejected duplicate never replaces a valid row."""
    deduplicated = dedup_keep_first(
        valid_rows(staged).drop(RECORD_ID), ["trip_id"], LOAD_ORDER
    )
    return deduplicated.withColumns(record_id()).select(*staged.columns)


def clean_zones(raw_zones: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each valid zone ID.

    All rows in a load share one timestamp, so the labels break ties to keep reruns deterministic.
    """
    zones = normalize_labels(
        parse_key_or_drop(raw_zones, "location_id"),
        ZONE_LABELS,
        MISSING_LABELS,
        UNKNOWN_LABEL,
    )
    latest = dedup_keep_latest(
        zones, ["location_id"], "loaded_at", [*ZONE_LABELS, "source_file"]
    )
    return latest.select(*ZONE_FILE_COLUMNS, "source_file", "loaded_at")
