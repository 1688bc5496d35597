"""Ingest landed data into Bronze.

Bronze rows are keyed by their position in the source file rather than by content. Ingestion is
therefore idempotent, completes any interrupted load, and never modifies existing rows.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit

from tripmill.lake import Lake
from tripmill.model.fields import TRIP_FIELDS
from tripmill.model.silver import ZONE_FILE_COLUMNS
from tripmill.operators.incremental import append_new_positions
from tripmill.session import create_small_dataframe
from tripmill.sources.csv_files import read_lookup_csv
from tripmill.sources.landing import (
    InvalidMonthRangeError,
    LandingSource,
    DataFrameSource,
    MonthlyFileSource,
    format_month,
    month_range,
)

log = logging.getLogger(__name__)

# Source file names and the default range of months to load.
TRIP_FILE = "yellow_tripdata_{month}.parquet"
ZONE_FILE = "reference/taxi_zone_lookup.csv"
DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2026, 7, 1)

_REQUEST_REPORT = (
    "request_id bigint, first_month string, last_month string, status string, "
    "months_requested int, months_missing int, rows_read bigint, rows_added bigint"
)


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingestion run: months requested and missing, and rows read and added."""

    months: Sequence[str] = ()
    missing: Sequence[str] = ()
    rows_read: int = 0
    rows_added: int = 0


class MissingMonthsError(FileNotFoundError):
    """Raised when some requested months have no source file. The rest are still loaded; see `report`."""

    def __init__(self, report: IngestReport):
        super().__init__(f"no file was delivered for {', '.join(report.missing)}")
        self.report = report


def open_monthly_files(lake: Lake, landing_dir: str) -> MonthlyFileSource:
    """Return a source for the monthly trip files in `landing_dir`. Part numbering is persisted in the lake."""
    return MonthlyFileSource(
        lake.spark, landing_dir, TRIP_FILE, lake.table("delivered_parts")
    )


def as_landed_rows(df: DataFrame) -> DataFrameSource:
    """Wrap a DataFrame of trips as a landing source. Its columns are the lowercased raw field names."""
    return DataFrameSource(
        df, {field.raw_keys[0].lower(): field.raw_keys[0] for field in TRIP_FIELDS}
    )


def _load_times(months: Sequence[str], loaded_at: datetime | None) -> Column:
    """Return `loaded_at` if given, otherwise the current time plus one microsecond per successive month.

    Every build rereads the rows at the watermark. Staggering the timestamps limits that to
    one month after a backfill, rather than the whole range.
    """
    if loaded_at:
        return lit(loaded_at)
    month_index = array_position(
        lit(list(months)).cast("array<string>"), col("source_month")
    )
    return (
        lit(datetime.now(timezone.utc)) + expr("INTERVAL 1 MICROSECOND") * month_index
    )


def _append_to_bronze(
    lake: Lake,
    source: LandingSource,
    months: Sequence[str],
    records_df: DataFrame,
    loaded_at: datetime | None,
) -> int:
    bronze = lake.table("bronze_trips").within(**source.reach(months))
    timestamped_df = records_df.withColumn("loaded_at", _load_times(months, loaded_at))
    rows_added = append_new_positions(bronze, timestamped_df, source.footprint(months))
    log.info("added %d rows to Bronze", rows_added)
    return rows_added


def ingest_all(
    lake: Lake, source: LandingSource, loaded_at: datetime | None = None
) -> int:
    """Append all new rows from `source` to Bronze and return the number of rows added."""
    months = source.months()
    return _append_to_bronze(lake, source, months, source.records(months), loaded_at)


def ingest_months(
    lake: Lake,
    source: LandingSource,
    start: date = DEFAULT_START,
    end: date = DEFAULT_END,
    loaded_at: datetime | None = None,
) -> IngestReport:
    """Append the new rows for a range of months to Bronze, creating the table if needed.

    A reversed range raises `InvalidMonthRangeError` before anything is read. If some months have
    no file, the available months are loaded first and `MissingMonthsError` is then raised.
    """
    months = month_range(start, end)
    available_months = sorted(set(months) & set(source.months()))
    rows_read = rows_added = 0
    if available_months:
        records_df = source.records(available_months)
        rows_read = records_df.count()
        rows_added = _append_to_bronze(
            lake, source, available_months, records_df, loaded_at
        )
    report = IngestReport(
        months, sorted(set(months) - set(available_months)), rows_read, rows_added
    )
    if report.missing:
        raise MissingMonthsError(report)
    return report


def process_load_requests(
    lake: Lake, source: LandingSource, requests_df: DataFrame
) -> DataFrame:
    """Run load requests in submission order and report each result, continuing past invalid ranges and missing files."""
    results = []
    for request in requests_df.orderBy("requested_at", "request_id").toLocalIterator():
        start = request.start_month or DEFAULT_START
        end = request.end_month or DEFAULT_END
        try:
            status, report = "ok", ingest_months(lake, source, start, end)
        except InvalidMonthRangeError:
            status, report = "invalid_range", IngestReport()
        except MissingMonthsError as error:
            status, report = "missing_file", error.report
        counts = (
            len(report.months),
            len(report.missing),
            report.rows_read,
            report.rows_added,
        )
        results.append(
            (
                request.request_id,
                format_month(start),
                format_month(end),
                status,
                *counts,
            )
        )
    return create_small_dataframe(lake.spark, results, _REQUEST_REPORT)


def ingest_zones(
    lake: Lake, landing_dir: str, loaded_at: datetime | None = None
) -> None:
    """Overwrite the Bronze zone lookup with the CSV in `landing_dir`, reading columns by position as strings."""
    zones_df = read_lookup_csv(
        lake.spark, f"{landing_dir}/{ZONE_FILE}", ZONE_FILE_COLUMNS
    )
    lineage_cols = {
        "source_file": lit(ZONE_FILE),
        "loaded_at": lit(loaded_at or datetime.now(timezone.utc)),
    }
    lake.table("zone_lookup").replace(zones_df.withColumns(lineage_cols))
