"""Landing sources that expose incoming rows as raw records with lineage columns."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tripmill.functions.records import to_raw_record
from tripmill.operators.joins import broadcast_if_small
from tripmill.session import clone_session, create_small_dataframe
from tripmill.sources.files import Location
from tripmill.sources.table import Table

_POSITION_COLUMNS = ("source_file", "file_row_number")
LINEAGE_COLUMNS = ("source_month", *_POSITION_COLUMNS)

# The zero-based range [`first_row`, `end_row`) of a part file starts at offset `rows_before` in its source file.
_ROW_RANGE_SCHEMA = "source_file string, part string, first_row bigint, end_row bigint, rows_before bigint"

_PERMISSIVE_READ_CONF = {
    # A file may contain two columns whose names differ only in case.
    "spark.sql.caseSensitive": "true",
    # Read nanosecond timestamps as epoch values instead of failing.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
}


class InvalidMonthRangeError(ValueError):
    """A range of months ends before it starts."""


class MissingPartError(ValueError):
    """Raised when a previously registered part file is missing or has lost rows."""


def format_month(day: date) -> str:
    """Format a date as `YYYY-MM`."""
    return day.isoformat()[:7]


def month_range(start: date, end: date) -> list[str]:
    """Return the months from `start` to `end` inclusive as `YYYY-MM`, ignoring the day of the month."""
    first, last = (day.year * 12 + day.month - 1 for day in (start, end))
    if last < first:
        raise InvalidMonthRangeError(
            f"the range ends in {format_month(end)}, before it starts in {format_month(start)}"
        )
    return [
        format_month(date(index // 12, index % 12 + 1, 1))
        for index in range(first, last + 1)
    ]


class LandingSource(Protocol):
    """A source of raw records for ingestion."""

    def months(self) -> list[str]:
        """Return the available months in ascending order."""

    def records(self, months: Sequence[str]) -> DataFrame:
        """Return each row in `months` as a `raw_record` with its source month, file and row number."""

    def footprint(self, months: Sequence[str]) -> Column:
        """Return a cheap predicate matching every stored row whose file and row number could recur in `months`."""

    def reach(self, months: Sequence[str]) -> dict[str, object]:
        """Return `Table.within` pruning arguments that retain every stored row from these months' source files."""


@dataclass(frozen=True)
class MonthlyFileSource:
    """A landing directory with one Parquet file per month, at `<root>/<YYYY-MM>/<file_name>`.

    The file name may contain a `{month}` placeholder. A month too large for one file may be a
    directory of part files under the same name, treated as one logical file. Parts are numbered in
    discovery order, with ties broken by name. `ledger` persists that order, so a late-arriving
    part never changes the row numbers of another.
    """

    spark: SparkSession
    root: str
    file_name: str
    ledger: Table

    def months(self) -> list[str]:
        directories = Location(self.spark, self.root).children()
        return [
            month
            for month in directories
            if Location(self.spark, f"{self.root}/{self._name(month)}").exists()
        ]

    def records(self, months: Sequence[str]) -> DataFrame:
        if not months:
            raise FileNotFoundError(f"{self.root} holds no monthly file")
        # Schemas drift between files, so convert each month to raw records before the union.
        session = clone_session(self.spark, _PERMISSIVE_READ_CONF)
        return reduce(
            DataFrame.union, (self._month(session, month) for month in months)
        )

    def footprint(self, months: Sequence[str]) -> Column:
        return col("source_month").isin(list(months))

    def reach(self, months: Sequence[str]) -> dict[str, object]:
        return {"partitions": months}

    def _name(self, month: str) -> str:
        # Relative to the root, so that moving the landing directory does not trigger a full reload.
        return f"{month}/{self.file_name.format(month=month)}"

    def _month(self, session: SparkSession, month: str) -> DataFrame:
        source_file = self._name(month)
        path = f"{self.root}/{source_file}"
        df = session.read.parquet(path).select(
            to_raw_record("*").alias("raw_record"),
            "_metadata.file_name",
            "_metadata.row_index",
        )
        row_number = col("row_index") + 1
        if Location(self.spark, path).is_folder():
            row_ranges_df = create_small_dataframe(
                session, self._number_parts(source_file, df), _ROW_RANGE_SCHEMA
            )
            join_condition = expr(
                "file_name = part AND row_index >= first_row AND row_index < end_row"
            )
            df = df.join(broadcast_if_small(row_ranges_df), join_condition)
            row_number += col("rows_before") - col("first_row")
        lineage = {
            "source_month": lit(month),
            "source_file": lit(source_file),
            "file_row_number": row_number,
        }
        return df.withColumns(lineage).select("raw_record", *LINEAGE_COLUMNS)

    def _number_parts(self, source_file: str, df: DataFrame) -> list[tuple]:
        """Return the row ranges of a multipart source file, registering any rows missing from the ledger.

        Ranges are persisted before any row is loaded, so an interrupted load resumes with the same row numbers.
        There is roughly one per part, so collecting them takes no more memory than Spark's directory listing.
        """
        existing = (
            self.ledger.read().filter(col("source_file") == source_file).collect()
            if self.ledger.exists()
            else []
        )
        row_counts = Counter(dict(df.groupBy("file_name").count().collect()))
        ledger_counts = Counter()
        new_ranges = []
        for row_range in existing:
            ledger_counts[row_range.part] += row_range.end_row - row_range.first_row
        if missing_counts := ledger_counts - row_counts:
            raise MissingPartError(
                f"{source_file} no longer has all the rows of {', '.join(sorted(missing_counts))}"
            )
        row_offset = ledger_counts.total()
        for part, new_row_count in sorted((row_counts - ledger_counts).items()):
            new_ranges.append(
                (source_file, part, ledger_counts[part], row_counts[part], row_offset)
            )
            row_offset += new_row_count
        if new_ranges:
            self.ledger.append(
                create_small_dataframe(
                    self.spark, new_ranges, _ROW_RANGE_SCHEMA
                ).coalesce(1)
            )
        return [*existing, *new_ranges]


@dataclass(frozen=True)
class DataFrameSource:
    """A landing source backed by a DataFrame that already has the lineage columns.

    `spellings` maps column names to raw record keys where the two differ.
    """

    rows: DataFrame
    spellings: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _extremes(self) -> dict[str, Row]:
        """The min and max source file name and row number for each month."""
        min_max_exprs = (
            array(F.min(name), F.max(name)).alias(name) for name in _POSITION_COLUMNS
        )
        return {
            row.source_month: row
            for row in self.rows.groupBy("source_month").agg(*min_max_exprs).collect()
        }

    def months(self) -> list[str]:
        return sorted(self._extremes)

    def records(self, months: Sequence[str]) -> DataFrame:
        df = self.rows.filter(col("source_month").isin(list(months)))
        columns = [
            col(name).alias(self.spellings.get(name, name))
            for name in df.columns
            if name not in LINEAGE_COLUMNS
        ]
        return df.select(to_raw_record(*columns).alias("raw_record"), *LINEAGE_COLUMNS)

    def footprint(self, months: Sequence[str]) -> Column:
        # A source file may span several months here, so filter stored rows by key range instead.
        predicate = lit(bool(months))
        for name in _POSITION_COLUMNS:
            if bounds := [
                bound for month in months for bound in self._extremes[month][name]
            ]:
                predicate &= col(name).between(min(bounds), max(bounds))
        return predicate

    def reach(self, months: Sequence[str]) -> dict[str, object]:
        file_names = [
            name for month in months for name in self._extremes[month].source_file
        ]
        return (
            {"source_file": (min(file_names), max(file_names))}
            if file_names
            else {"partitions": ()}
        )
