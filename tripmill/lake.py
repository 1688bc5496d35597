"""Table catalog and storage layout.

A *lake* is the directory maintained by ingest and build runs. An *export* is a directory of raw
inputs, one Parquet table each, from which the downstream tables are derived on the fly. Both map
table names to DataFrames, so every report runs on either.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmill.model import calendar, gold, silver
from tripmill.model.descriptions import DESCRIPTIONS
from tripmill.model.dictionaries import DICTIONARIES
from tripmill.model.fields import LOAD_ORDER, POSITION_COLUMNS
from tripmill.model.staging import open_records, record_id, stage
from tripmill.model.suite import PRIMARY_KEYS
from tripmill.operators.rules import ISSUE_COLUMN, quarantine_rows
from tripmill.session import configure_session, run_concurrently
from tripmill.sources.files import Location
from tripmill.sources.scratch import create_scratch_directory
from tripmill.sources.table import TableDescription, Table

Tables = Mapping[str, DataFrame]

LAYERS = {
    "bronze": ("bronze_trips", "zone_lookup"),
    "silver": (
        "silver_trips",
        "rejected_trips",
        "silver_zones",
        *(dictionary.name for dictionary in DICTIONARIES),
    ),
    "gold": (
        "fact_trips",
        "dim_date",
        "dim_time",
        "dim_zone",
        *(dictionary.dimension for dictionary in DICTIONARIES),
    ),
    "summaries": (
        *("check_results", "delivered_parts", "load_issues"),
        *("hourly_revenue", "daily_revenue", "zone_pickups", "monthly_sketches"),
    ),
}
LAYER_BY_TABLE = {name: layer for layer, names in LAYERS.items() for name in names}

_TABLE_KEYS = {
    **{name: (key,) for name, key in PRIMARY_KEYS.items()},
    "bronze_trips": POSITION_COLUMNS,
    "hourly_revenue": ("pickup_date_key", "pickup_hour", "payment_type_id"),
    "daily_revenue": ("pickup_date_key", "payment_type_id"),
    "load_issues": ("source_file", "loaded_at", "outcome"),
    "zone_pickups": ("location_id", "quarter_start"),
    "monthly_sketches": ("year_month",),
}

# These tables are partitioned by source month, which for a valid trip is its pickup month, and
# clustered by the listed columns. Bronze is left unclustered to avoid the most expensive shuffle.
_CLUSTERING_COLUMNS = {
    "bronze_trips": (),
    "silver_trips": ("pickup_datetime", "trip_id"),
    "rejected_trips": (ISSUE_COLUMN, "source_record_id"),
    "fact_trips": ("pickup_date_key", "pickup_time_key", "trip_id"),
    "hourly_revenue": (),
    "zone_pickups": (),
}
# Columns with data-skipping statistics, which let watermark lookups, ingests and builds prune slices without reading them.
_STATS_COLUMNS = {
    "bronze_trips": ("loaded_at", "source_file"),
    **dict.fromkeys(("silver_trips", "rejected_trips", "fact_trips"), ("loaded_at",)),
}
# A trip's ID determines its pickup time, and therefore its position in the clustering order of these tables.
_RANGE_MERGE_OPTIONS = {
    "silver_trips": {
        "keep_first": LOAD_ORDER,
        "digests": ("trip_id",),
        "derived": record_id,
    },
    "fact_trips": {"keep_first": ("loaded_at", "source_file"), "digests": ("trip_id",)},
}
_BRONZE_VIEWS = {"bronze_records": open_records, "stage_trips": stage}

# If set on the session, an export's trip records are repartitioned into this many partitions before parsing.
PARSE_TASKS_CONF = "tripmill.parseTasks"


class Lake(Tables):
    """The tables stored under `<root>/<layer>/<table>`, plus two views over Bronze."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared checkpoint directory. It is deleted when the application ends."""
        return cls(spark, create_scratch_directory(spark, "lake").path)

    def table(self, name: str) -> Table:
        """Return a handle to the named table, whether or not it has been written yet."""
        return Table(
            self.spark,
            f"{self.root}/{LAYER_BY_TABLE[name]}/{name}",
            key=_TABLE_KEYS.get(name, ()),
            partition_by="source_month" if name in _CLUSTERING_COLUMNS else None,
            cluster_by=_CLUSTERING_COLUMNS.get(name, ()),
            tracked=_STATS_COLUMNS.get(name, ()),
            description=DESCRIPTIONS.get(name, TableDescription()),
            **_RANGE_MERGE_OPTIONS.get(name, {}),
        )

    def scan(self, name: str) -> DataFrame:
        """Read the current rows of a stored table."""
        return self.table(name).read()

    def snapshot(self, names: Collection[str]) -> Tables:
        """Return a snapshot of the named tables that is unaffected by later writes."""
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, *(partial(self.scan, name) for name in names)
                ),
                strict=True,
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        return (
            _BRONZE_VIEWS[name](self.scan("bronze_trips"))
            if name in _BRONZE_VIEWS
            else self.scan(name)
        )

    def __contains__(self, name: object) -> bool:
        table_name = "bronze_trips" if name in _BRONZE_VIEWS else name
        return table_name in LAYER_BY_TABLE and self.table(table_name).exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in (*LAYER_BY_TABLE, *_BRONZE_VIEWS) if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


_DERIVATIONS: dict[str, Callable[["Export"], DataFrame]] = {
    **{
        name: lambda tables, view=view: view(tables["bronze_trips"])
        for name, view in _BRONZE_VIEWS.items()
    },
    "silver_trips": lambda tables: silver.clean_trips(tables["stage_trips"]),
    "rejected_trips": lambda tables: quarantine_rows(tables["stage_trips"]),
    "silver_zones": lambda tables: silver.clean_zones(tables["zone_lookup"]),
    "fact_trips": lambda tables: gold.trip_facts(tables["silver_trips"], tables),
    "dim_date": lambda tables: calendar.dim_date(tables.spark),
    "dim_time": lambda tables: calendar.dim_time(tables.spark),
    "dim_zone": lambda tables: gold.build_zone_dimension(tables["silver_zones"]),
    **{
        dictionary.dimension: lambda tables, name=dictionary.name: tables[name]
        for dictionary in DICTIONARIES
    },
}


class Export(Tables):
    """Raw inputs at `<folder>/<table>.parquet`, plus lazy views of every table derived from them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = folder.rstrip("/")
        self._views: dict[str, DataFrame] = {}

    def scan(self, name: str) -> DataFrame:
        """Read an input table exactly as it is stored."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def _for_parsing(self, name: str) -> DataFrame:
        """Read trip records, repartitioning if `PARSE_TASKS_CONF` is set to parallelize exports with few row groups."""
        num_partitions = self.spark.conf.get(PARSE_TASKS_CONF, None)
        return (
            self.scan(name).repartition(int(num_partitions), *POSITION_COLUMNS)
            if num_partitions
            else self.scan(name)
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._views:
            if name in _DERIVATIONS:
                self._views[name] = _DERIVATIONS[name](self)
            elif name in ("bronze_trips", "landed_trips"):
                self._views[name] = self._for_parsing(name)
            else:
                self._views[name] = self.scan(name)
        return self._views[name]

    def __contains__(self, name: object) -> bool:
        return name in list(self)

    def __iter__(self) -> Iterator[str]:
        files = Location(self.spark, self.folder).children()
        yield from (
            name.removesuffix(".parquet") for name in files if name.endswith(".parquet")
        )
        yield from _DERIVATIONS

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, path: str) -> Lake | Export:
    """Open `path` as a `Lake` if it contains a layer directory, otherwise as an `Export`."""
    is_lake = any(layer in LAYERS for layer in Location(spark, path).children())
    return Lake(spark, path) if is_lake else Export(spark, path)


def register_layers(tables: Tables) -> None:
    """Register each table as a temporary view of the same name, for use in `spark.sql`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
