"""End-to-end pipeline from landed data to validated Gold tables."""

from datetime import date, datetime

from tripmill.lake import Lake
from tripmill.model.dictionaries import DICTIONARIES, CodeTables
from tripmill.plans.build import BuildReport, build
from tripmill.plans.ingest import IngestReport, ingest_all, ingest_months, ingest_zones
from tripmill.sources.landing import LandingSource, month_range


def ingest_range(
    lake: Lake,
    trips: LandingSource,
    zone_landing: str | None,
    start: date,
    end: date,
    loaded_at: datetime | None = None,
) -> IngestReport:
    """Overwrite the zone lookup if `zone_landing` is given, then ingest a range of months.

    A reversed range is rejected before anything is written. Zones are loaded first so that the
    available months can still be built if a missing month raises an error.
    """
    month_range(start, end)
    if zone_landing:
        ingest_zones(lake, zone_landing, loaded_at)
    return ingest_months(lake, trips, start, end, loaded_at)


def process_delivery(
    lake: Lake,
    trips: LandingSource,
    codes: CodeTables,
    zone_landing: str | None = None,
    months: tuple[date, date] | None = None,
    loaded_at: datetime | None = None,
    **build_options: object,
) -> BuildReport:
    """Ingest a delivery, update Silver and Gold, and run data quality checks.

    Idempotent, and handles both the initial load, which creates all layers, and incremental loads.
    If `months` is omitted, all available months are loaded. If `zone_landing` (the directory
    containing a new zone file) is omitted, the existing zone lookup is kept, as are any
    dictionaries missing from `codes`. `build_options` are forwarded to `build`.
    """
    if months:
        ingest_range(lake, trips, zone_landing, *months, loaded_at)
    else:
        if zone_landing:
            ingest_zones(lake, zone_landing, loaded_at)
        ingest_all(lake, trips, loaded_at)
    code_overrides = {
        dictionary.name: codes[dictionary.name]
        for dictionary in DICTIONARIES
        if dictionary.name in codes
    }
    return build(lake, code_overrides, **build_options)
