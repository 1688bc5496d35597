"""Versioned Parquet tables with atomic commits.

Incremental builds use a table's latest load time as their watermark, so a partial write must
never be visible: it would advance the watermark past rows that were not stored. Spark's own
append and overwrite give no such guarantee. Each write therefore goes to its own directory,
and a small version manifest, written last, lists the directories that make up the table:

    <table>/write=<id>/<partition column>=<value>/part-*.parquet
    <table>/_versions/<number>.json

Files are immutable, so writes never affect readers. Concurrent writers are not supported.
"""

import json
import math
from collections import ChainMap, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, unhex
from pyspark.sql.types import StructField, StructType, TimestampType

from tripmill.session import run_concurrently, tuned
from tripmill.sources.files import PARQUET_OPTIONS, Location, UniqueDirectory

# A slice is the set of files that one write added to one partition.
SLICE, FILE = "_slice", "_file"
COMPACTED_FILE_BYTES = 256 << 20
_MAX_CONCURRENT_COMPACTIONS = 32
# Without this, Spark sorts each task's rows by partition before writing, and wide rows spill to disk.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 16}
_VERSION_FILE_GLOB = "_versions/[0-9]*.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableDescription:
    """Table and column comments."""

    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class _VersionManifest:
    """Each slice's directory, write-time row count and min/max `ranges`, and active `files` if some were removed."""

    number: int = 0
    schema: StructType | None = None
    description: str | None = None
    folders: dict[str, str] = field(default_factory=dict)
    ranges: dict[str, dict[str, list]] = field(default_factory=dict)
    files: dict[str, list[str]] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    consumed: list[str] = field(default_factory=list)


def _get_slice_partition(slice_id: str) -> str:
    return slice_id.partition("/")[2]


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table with its key and physical layout.

    `partition_by` names a non-null string column that partitions the table into directories.
    `cluster_by` range-partitions rows across files by those columns and sorts each file, so that
    Parquet statistics can skip most of a partition. End it with a unique column, which lets a
    heavily skewed value span many files. With `presorted`, the input is assumed to be
    range-partitioned already and is not shuffled. The manifest stores each slice's min and max of
    the `tracked` columns, with timestamps as epoch microseconds.

    If the key determines a row's partition and sort position, `keep_first` may specify the ordering
    used to deduplicate on the key. Merges then handle duplicates in a single shuffle. To reduce
    shuffle size, `digests` lists lowercase hex clustering columns, which are shuffled as binary, and
    `derived` supplies columns that are dropped before the shuffle and recomputed afterwards.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    tracked: tuple[str, ...] = ()
    description: TableDescription = TableDescription()
    presorted: bool = False
    hidden: frozenset[str] = frozenset()
    keep_first: tuple[str, ...] = ()
    digests: tuple[str, ...] = ()
    derived: Callable[[], dict[str, Column]] = dict

    @property
    def order(self) -> list[str]:
        """The sort columns: the partition column, if any, followed by the clustering columns."""
        return [*filter(None, [self.partition_by]), *self.cluster_by]

    def in_ranges(
        self, df: DataFrame, num_partitions: int | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Range-partition `df` by `order` and return it with the names of the added binary columns.

        A window partitioned by `order` and those columns needs no further shuffle.
        """
        packed = {name: f"_packed_{name}" for name in self.digests}
        derived = self.derived()
        packed_df = df.withColumns({packed[name]: unhex(name) for name in packed}).drop(
            *packed, *derived
        )
        shuffled_df = packed_df.repartitionByRange(
            *filter(None, [num_partitions]),
            *(packed.get(name, name) for name in self.order),
        )
        restored_df = shuffled_df.withColumns(
            {name: F.lower(F.hex(packed[name])) for name in packed}
        ).withColumns(derived)
        return restored_df.select(*df.columns, *packed.values()), list(packed.values())

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._at(_VERSION_FILE_GLOB).last_match() is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not change the returned DataFrame."""
        return self.read_slices().drop(SLICE, FILE)

    def slices(self) -> list[str]:
        """Return the IDs of the table's current slices, excluding pruned ones."""
        return [id_ for id_ in self._latest().folders if id_ not in self.hidden]

    def read_slices(self, slice_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given slices (all by default), adding the slice ID as `_slice` and the file name as `_file`."""
        version = self._written()
        ids = [
            id_
            for id_ in version.folders
            if id_ not in self.hidden and (slice_ids is None or id_ in slice_ids)
        ]
        paths = [
            f"{version.folders[id_]}/{file}"
            for id_ in ids
            for file in version.files.get(id_, [""])
        ]
        return self._scan(version.schema, paths)

    def count(self, slice_ids: Collection[str]) -> int:
        """Count the rows in the given slices, using manifest statistics when possible."""
        version = self._latest()
        if all(id_ in version.rows and id_ not in version.files for id_ in slice_ids):
            return sum(version.rows[id_] for id_ in slice_ids)
        return self.read_slices(slice_ids).count()

    def read_storage(self) -> DataFrame:
        """Read every data file under the table path, even unreferenced ones, with Spark's `_metadata` column."""
        return self.spark.read.schema(
            self._written().schema.add("write", "string")
        ).parquet(self.path)

    def stored_description(self) -> TableDescription:
        """Return the table and column comments from the latest manifest."""
        version = self._written()
        comments = {
            column.name: column.metadata.get("comment") for column in version.schema
        }
        return TableDescription(version.description, comments)

    def within(
        self, partitions: Collection[str] | None = None, **ranges: tuple
    ) -> "Table":
        """Return a view that prunes slices outside the given partitions or tracked column ranges.

        Reads neither list nor open pruned slices. Either bound of a range may be None.
        """
        version = self._latest()

        def may_match(slice_id: str) -> bool:
            for name, (lower, upper) in ranges.items():
                min_value, max_value = version.ranges.get(slice_id, {}).get(
                    name, (None, None)
                )
                if any(
                    None not in pair and pair[0] > pair[1]
                    for pair in ((lower, max_value), (min_value, upper))
                ):
                    return False
            return partitions is None or _get_slice_partition(slice_id) in partitions

        return replace(
            self,
            hidden=self.hidden | {id_ for id_ in version.folders if not may_match(id_)},
        )

    def tracked_maxima(self, column: str) -> list | None:
        """Return each slice's write-time max of `column` from the manifest, or None if any slice lacks statistics."""
        ranges = self._latest().ranges
        bounds = [ranges.get(id_, {}).get(column) for id_ in self.slices()]
        return (
            None
            if None in bounds
            else [max_value for _, max_value in bounds if max_value is not None]
        )

    def consumed(self) -> set[str]:
        """Return the IDs of the source slices already processed into this table. `replace` resets them."""
        return set(self._latest().consumed)

    def record_consumed(self, slice_ids: Collection[str]) -> None:
        """Set the source slice IDs that `consumed` returns, committing a new version only if they changed."""
        version = self._written()
        if sorted(slice_ids) != version.consumed:
            self._publish(
                replace(version, number=version.number + 1, consumed=sorted(slice_ids))
            )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table's data and schema with `df`."""
        self._commit(
            _VersionManifest(self._latest().number, df.schema), self._write(df)
        )

    def append(
        self,
        df: DataFrame,
        retire: Collection[str] = (),
        retire_files: Iterable[tuple[str, str]] = (),
    ) -> set[str]:
        """Append `df` and remove the given slices or files in a single commit. Return the new slice IDs.

        The table is created if missing. Otherwise column names and types must match its schema,
        and no version is committed if nothing changes.
        """
        version = self._latest()
        schema = version.schema or df.schema
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in schema
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {df.schema.simpleString()}"
            )
        base_version = self._without(version, retire, retire_files)
        new_slices = self._write(df)
        if not self.partition_by and self._scan(schema, new_slices.values()).isEmpty():
            self._at(new_slices.popitem()[1]).remove_if_own()
        if new_slices or base_version != version or version.schema is None:
            self._commit(replace(base_version, schema=schema), new_slices)
        return set(new_slices)

    def compact(self, file_bytes: int = COMPACTED_FILE_BYTES) -> None:
        """Compact partitions with multiple slices or small files into files of about `file_bytes`.

        Partitions that fit in one file are coalesced concurrently without a shuffle. Each larger
        partition is rewritten in its own commit.
        """
        version = self._latest()
        slices_by_partition = defaultdict(list)
        small_partitions = []
        for id_ in self.slices():
            slices_by_partition[_get_slice_partition(id_)].append(id_)
        presorted_table = replace(self, presorted=True)
        for ids in slices_by_partition.values():
            file_sizes = [
                size for id_ in ids for size in self._files_of(version, id_).values()
            ]
            num_files = math.ceil(sum(file_sizes) / file_bytes)
            if len(ids) == 1 and len(file_sizes) <= num_files:
                continue
            if num_files == 1:
                small_partitions.append(ids)
            else:
                df = self.read_slices(ids).drop(SLICE, FILE)
                df = (
                    self.in_ranges(df, num_files)[0][df.columns]
                    if self.cluster_by
                    else df.coalesce(num_files)
                )
                presorted_table.append(df, retire=ids)

        def coalesce_slices(ids: list[str]) -> dict[str, str]:
            return presorted_table._write(
                self.read_slices(ids).drop(SLICE, FILE).coalesce(1)
            )

        for start in range(0, len(small_partitions), _MAX_CONCURRENT_COMPACTIONS):
            batch = small_partitions[start : start + _MAX_CONCURRENT_COMPACTIONS]
            base_version = self._without(
                self._latest(), [id_ for ids in batch for id_ in ids], ()
            )
            self._commit(
                base_version,
                dict(
                    ChainMap(
                        *run_concurrently(
                            self.spark,
                            *(partial(coalesce_slices, ids) for ids in batch),
                        )
                    )
                ),
            )

    def unused_paths(self) -> list[str]:
        """List the unreferenced directories and files left by superseded or failed writes."""
        version, unused = self._latest(), []
        for write_dir in Location(self.spark, self.path).children():
            if write_dir.startswith("write="):
                slice_dirs = set(self._slices_of(write_dir).values())
                active_dirs = set(version.folders.values())
                unused += (
                    sorted(slice_dirs - active_dirs)
                    if slice_dirs & active_dirs
                    else [write_dir]
                )
        for id_, active_files in version.files.items():
            slice_dir = version.folders[id_]
            unused += [
                f"{slice_dir}/{name}"
                for name in self._at(slice_dir).children()
                if name not in active_files
            ]
        return [f"{self.path}/{path}" for path in unused]

    def free_unused(self) -> list[str]:
        """Delete the unreferenced paths this process wrote, and return the rest for their owner to clean up.

        This may invalidate DataFrames read from an earlier version.
        """
        return [
            path
            for path in self.unused_paths()
            if not Location(self.spark, path).remove_if_own()
        ]

    def _scan(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        read_schema = StructType(list(schema.fields)).add("write", "string")
        if paths:
            reader = self.spark.read.schema(read_schema).option("basePath", self.path)
            df = reader.parquet(*(f"{self.path}/{path}" for path in paths))
        else:
            nulls = (
                lit(None).cast(col.dataType).alias(col.name, metadata=col.metadata)
                for col in read_schema
            )
            df = self.spark.range(0).select(*nulls)
        lineage = {
            SLICE: F.col("write"),
            FILE: F.col("_metadata.file_name") if paths else lit(""),
        }
        if self.partition_by:
            # Spark writes empty strings to the default partition, which it reads back as null.
            lineage[self.partition_by] = coalesce(self.partition_by, lit(""))
            lineage[SLICE] = concat_ws("/", "write", lineage[self.partition_by])
        df = df.withColumns(lineage).selectExpr(
            *(f"`{name}`" for name in schema.names), SLICE, FILE
        )
        return (
            df.withMetadata(self.partition_by, schema[self.partition_by].metadata)
            if self.partition_by
            else df
        )

    def _files_of(self, version: _VersionManifest, slice_id: str) -> dict[str, int]:
        file_sizes = self._at(version.folders[slice_id]).sizes()
        return {
            name: file_sizes[name] for name in version.files.get(slice_id, file_sizes)
        }

    def _without(
        self,
        version: _VersionManifest,
        slice_ids: Collection[str],
        files: Iterable[tuple[str, str]],
    ) -> _VersionManifest:
        removed, remaining = defaultdict(set), dict(version.files)
        for id_, name in files:
            removed[id_].add(name)
        current = {
            id_: self._files_of(version, id_).keys()
            for id_ in removed.keys() & version.folders.keys()
        }
        if not version.folders.keys() >= {*slice_ids, *removed} or any(
            removed[id_] - current[id_] for id_ in removed
        ):
            raise RuntimeError(f"another writer has changed {self.path}")
        remaining |= {
            id_: sorted(current[id_] - removed[id_]) for id_ in removed
        } | dict.fromkeys(slice_ids, [])
        return replace(
            version,
            folders={
                id_: path
                for id_, path in version.folders.items()
                if remaining.get(id_) != []
            },
            files=remaining,
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        partition_columns = [self.partition_by] if self.partition_by else []
        if self.cluster_by:
            df = df if self.presorted else df.repartitionByRange(*self.order)
            df = df.sortWithinPartitions(*self.order)
        write_dir = UniqueDirectory(self.spark, self.path, "write=")
        with tuned(
            df.sparkSession,
            _UNSORTED_WRITE_CONF if partition_columns and not self.cluster_by else {},
        ):
            df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_columns).parquet(
                write_dir.path
            )
        if not (slices := self._slices_of(write_dir.name)):
            write_dir.remove_if_own()
        return slices

    def _slices_of(self, write_dir: str) -> dict[str, str]:
        write_id = write_dir.removeprefix("write=")
        if not self.partition_by:
            return {write_id: write_dir}
        slices = {}
        for name in self._at(write_dir).children():
            value = name.partition("=")[2]
            slices[
                f"{write_id}/{'' if value == _HIVE_DEFAULT_PARTITION else unquote(value)}"
            ] = f"{write_dir}/{name}"
        return slices

    def _measure(self, schema: StructType, new_slices: Mapping[str, str]) -> list[Row]:
        if not (self.tracked and new_slices):
            return []
        timestamp_columns = {
            column.name for column in schema if column.dataType == TimestampType()
        }
        exprs = {
            name: f"unix_micros({name})" if name in timestamp_columns else name
            for name in self.tracked
        }
        min_max_exprs = (
            F.expr(f"array(min({expr}), max({expr})) AS {name}")
            for name, expr in exprs.items()
        )
        return (
            self._scan(schema, new_slices.values())
            .groupBy(SLICE)
            .agg(F.count("*"), *min_max_exprs)
            .collect()
        )

    def _commit(self, base: _VersionManifest, new_slices: Mapping[str, str]) -> None:
        def with_comment(column: StructField) -> StructField:
            comment = self.description.columns.get(column.name)
            metadata = {"comment": comment} if comment else column.metadata
            return StructField(column.name, column.dataType, metadata=metadata)

        def filter_active_slices(by_slice: dict) -> dict:
            return {
                id_: value for id_, value in by_slice.items() if id_ in base.folders
            }

        ranges, files, row_counts = map(
            filter_active_slices, (base.ranges, base.files, base.rows)
        )
        for id_, count, *bounds in self._measure(base.schema, new_slices):
            row_counts[id_], ranges[id_] = count, dict(
                zip(self.tracked, bounds, strict=True)
            )
        schema = StructType(list(map(with_comment, base.schema)))
        description = self.description.table or base.description
        slice_dirs = base.folders | new_slices
        self._publish(
            _VersionManifest(
                base.number + 1,
                schema,
                description,
                slice_dirs,
                ranges,
                files,
                row_counts,
                base.consumed,
            )
        )

    def _latest(self) -> _VersionManifest:
        manifest_file = self._at(_VERSION_FILE_GLOB).last_match()
        if manifest_file is None:
            return _VersionManifest()
        payload = json.loads(manifest_file.read_text())
        return _VersionManifest(
            **payload | {"schema": StructType.fromJson(payload["schema"])}
        )

    def _written(self) -> _VersionManifest:
        version = self._latest()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return version

    def _publish(self, version: _VersionManifest) -> None:
        payload = asdict(replace(version, schema=version.schema.jsonValue()))
        self._at(f"_versions/{version.number:010d}.json").publish(
            json.dumps(payload).encode()
        )

    def _at(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.path}/{relative_path}")
