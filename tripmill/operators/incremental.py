"""Incremental loading: high-water marks and merges by key.

Keys must be unique within a batch, unless the table has a `keep_first` and is not `presorted`. A
batch may be read several times. `scope` is a filter that must keep every stored row the batch could
match. Together with `Table.within` it lets a merge read a few files instead of scanning the whole
table. Merges return the number of keys inserted.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    shiftright,
    struct,
    unix_micros,
    xxhash64,
)

from tripmill.functions.times import floor_time
from tripmill.operators.dedup import dedup_keep_first, dedup_hot_keys
from tripmill.operators.joins import broadcast_if_small
from tripmill.session import get_initial_shuffle_partitions
from tripmill.sources.scratch import materialized
from tripmill.sources.table import FILE, SLICE, Table

log = logging.getLogger(__name__)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ROWS_PER_RANGE = 750_000
_MAX_BROADCAST_KEYS = 500_000
_LOAD_BUCKETS = 4096


def _from_micros(micros: int | None) -> datetime | None:
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def _to_micros(timestamp: datetime | None) -> int | None:
    return (
        None if timestamp is None else (timestamp - _EPOCH) // timedelta(microseconds=1)
    )


def aggregate_timestamp(df: DataFrame, aggregate: Column) -> datetime | None:
    """Compute a timestamp aggregate, collecting it as epoch microseconds so the local time zone has no effect."""
    return _from_micros(df.agg(unix_micros(aggregate)).first()[0])


def high_water_mark(table: Table, column: str = "loaded_at") -> datetime | None:
    """Return the latest timestamp in `column`, or None if the table is missing or empty.

    If the table tracks the column, no data files are read, and the watermark is the latest
    timestamp recorded when its slices were written.
    """
    maxima = table.tracked_maxima(column)
    return (
        aggregate_timestamp(table.read(), F.max(column))
        if maxima is None
        else _from_micros(max(maxima, default=None))
    )


def read_slices_since(
    table: Table, watermark: datetime | None, column: str = "loaded_at"
) -> DataFrame:
    """Read the slices with data at or after `watermark`. Older slices are pruned before file listing."""
    return table.within(**{column: (_to_micros(watermark), None)}).read()


def pending_slices(
    source: Table, target: Table, watermark: datetime | None, column: str = "loaded_at"
) -> set[str]:
    """Return the `source` slices that may contain rows for the target's next batch, given its watermark.

    A target that receives few rows has an old watermark, or none. A slice it has already consumed has
    no rows for it past the watermark, or the watermark would have advanced, so such a slice is
    included only if it covers the watermark itself.
    """
    micros = _to_micros(watermark)
    unconsumed = (
        set(source.within(**{column: (micros, None)}).slices()) - target.consumed()
    )
    return (
        unconsumed
        if watermark is None
        else unconsumed | set(source.within(**{column: (micros, micros)}).slices())
    )


def watermark_filter(watermark: datetime | None, column: str = "loaded_at") -> Column:
    """Build the filter that selects a table's next batch.

    The bound is inclusive because more rows with the same load time may have become visible. The
    watermark is a literal, so it is pushed down to the Parquet scan, which uses statistics to skip older files.
    """
    return lit(True) if watermark is None else col(column) >= lit(watermark)


def find_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `stored`."""
    return batch.join(stored.select(*keys), list(keys), "left_anti").select(
        *batch.columns
    )


def _in_ranges(table: Table, rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Range-partition rows by the table layout, in partitions small enough to sort in memory.

    Return the partitioned rows and the columns that group each key's rows within a partition.
    """
    rows, estimated_rows = dedup_hot_keys(
        rows, [*table.key, "_stored"], table.keep_first
    )
    num_ranges = estimated_rows // _ROWS_PER_RANGE + 1
    partitioned, added_columns = table.in_ranges(
        rows,
        (
            num_ranges
            if num_ranges > get_initial_shuffle_partitions(rows.sparkSession)
            else None
        ),
    )
    return partitioned, [*table.order, *added_columns]


def find_new_rows_by_range(
    table: Table, batch: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Return the first row for each new key, in the table's layout. The batch and stored keys share one shuffle."""
    combined = batch.withColumn("_stored", lit(False))
    if stored is not None:
        combined = combined.unionByName(
            stored.select(*table.order, lit(True).alias("_stored")),
            allowMissingColumns=True,
        )
    partitioned, keys = _in_ranges(table, combined)
    return dedup_keep_first(
        partitioned, keys, [desc("_stored"), *table.keep_first]
    ).filter("NOT _stored")[batch.columns]


def append_new_rows(table: Table, batch: DataFrame, scope: Column | None = None) -> int:
    """Insert the rows whose key is new. Stored rows are never updated, and only their keys are read."""
    stored = (
        table.read().filter(lit(True) if scope is None else scope)
        if table.exists()
        else None
    )
    if table.keep_first and not table.presorted:
        table, batch = replace(table, presorted=True), find_new_rows_by_range(
            table, batch, stored
        )
    elif stored is not None:
        batch = find_new_rows(batch, stored, table.key)
    return table.count(table.append(batch))


def _block_and_bit(position_column: str) -> tuple[Column, Column]:
    """Return the index of a position's 64-position block and its bit in that block's bitmask."""
    return shiftright(position_column, 6), expr(
        f"shiftleft(1L, int(`{position_column}` & 63))"
    )


@contextmanager
def _position_masks(
    stored: DataFrame, files: DataFrame, key: Sequence[str]
) -> Iterator[DataFrame | None]:
    """Yield the stored positions of `files` as one `_mask` bitmask per file and `_block`, or None if `files` is empty."""
    if files.isEmpty():
        yield None
        return
    file_column, position_column = key
    block, bit = _block_and_bit(position_column)
    blocks = stored.join(broadcast_if_small(files), file_column, "left_semi").groupBy(
        file_column, block.alias("_block")
    )
    with materialized(blocks.agg(bit_or(bit).alias("_mask"))) as masks:
        yield (
            broadcast(masks)
            if masks.count() <= _MAX_BROADCAST_KEYS
            else masks.hint("shuffle_hash")
        )


def _find_new_positions(
    batch: DataFrame,
    file_ranges: DataFrame,
    masks: DataFrame | None,
    key: Sequence[str],
) -> DataFrame:
    """Like `find_new_rows` for a (file, position) key, using each stored file's position range and bitmasks for gaps."""
    file_column, position_column = key
    joined = batch.join(broadcast_if_small(file_ranges), file_column, "left")
    in_range = coalesce(
        col(position_column).between(col("_first"), col("_last")), lit(False)
    )
    new_rows = joined.filter(~in_range).select(*batch.columns)
    if masks is None:
        return new_rows
    block, bit = _block_and_bit(position_column)
    candidates = joined.filter(in_range & col("_has_gaps")).withColumn("_block", block)
    in_gap = coalesce("_mask", lit(0)).bitwiseAND(bit) == 0
    return new_rows.union(
        candidates.join(masks, [file_column, "_block"], "left")
        .filter(in_gap)
        .select(*batch.columns)
    )


def append_new_positions(table: Table, batch: DataFrame, scope: Column) -> int:
    """Like `append_new_rows` for a partitioned table keyed by file and position, mostly without a shuffle.

    Each stored file is summarized by its minimum and maximum position. Rows outside that range are
    new, and rows inside it are already stored unless the file has gaps. Only then are positions looked
    up, in bitmasks with one bit per position. A first pass over just the keys finds the partitions
    with new rows; only those are read in full.
    """
    if not table.exists():
        return append_new_rows(table, batch)
    file_column, position_column = table.key
    min_pos = F.min(position_column)
    max_pos = F.max(position_column)
    stored = table.read().filter(scope)
    aggs = (
        min_pos.alias("_first"),
        max_pos.alias("_last"),
        (min_pos + (count("*") - 1) < max_pos).alias("_has_gaps"),
    )
    with (
        materialized(stored.groupBy(file_column).agg(*aggs)) as file_ranges,
        _position_masks(stored, file_ranges.filter("_has_gaps"), table.key) as masks,
    ):
        new_rows = _find_new_positions(batch, file_ranges, masks, table.key)
        if row_counts := count_rows_by_partition(table, new_rows):
            table.append(new_rows.filter(partition_filter(table, row_counts)))
    return sum(row_counts.values())


def _overlapping_load_filters(
    table: Table, batch: DataFrame, stored: DataFrame
) -> tuple[Column, Column]:
    """Build filters for the batch loads and stored loads that may share a key. Only hashes are shuffled."""
    load_bucket = pmod(xxhash64(table.partition_by, *table.tracked), lit(_LOAD_BUCKETS))
    batch_hashes, stored_hashes = (
        df.select(xxhash64(*table.key), load_bucket) for df in (batch, stored)
    )
    matches = batch_hashes.toDF("hash", "new").join(
        stored_hashes.toDF("hash", "old"), "hash"
    )
    batch_buckets, stored_buckets = matches.agg(
        collect_set("new"), collect_set("old")
    ).first()
    return load_bucket.isin(batch_buckets), load_bucket.isin(stored_buckets)


def _is_batch_unchanged(
    batch: DataFrame, stored: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> bool:
    """Return whether every batch key is stored with the same values in `columns`. Value comparison is null-safe."""
    batch_values, stored_values = (
        df.select(*key, struct(*columns).alias("_values")) for df in (batch, stored)
    )
    return (
        batch_values.join(
            stored_values.hint("merge"), batch_values.columns, "left_anti"
        ).count()
        == 0
    )


def _match_stored_rows(
    table: Table, batch: DataFrame, stored: DataFrame, compare_expr: Column
) -> DataFrame:
    """Return one batch row per key, with the matching stored row's slice, file and `compare_expr` (as `_old`)."""
    if not table.keep_first:
        return batch.join(
            stored.select(*table.key, SLICE, FILE, compare_expr.alias("_old")),
            list(table.key),
            "left",
        )
    stored = stored.select(
        *table.order,
        SLICE,
        FILE,
        compare_expr.alias("_old"),
        lit(True).alias("_stored"),
    )
    combined = batch.withColumn("_stored", lit(False)).unionByName(
        stored, allowMissingColumns=True
    )
    partitioned, keys = _in_ranges(table, combined)
    key_window = Window.partitionBy(*keys).orderBy(desc("_stored"), *table.keep_first)
    is_first = ~col("_stored") & lag("_stored", 1, True).over(key_window)
    match_columns = {name: lag(name).over(key_window) for name in (SLICE, FILE, "_old")}
    return partitioned.withColumns(match_columns | {"_is_first": is_first}).filter(
        "_is_first"
    )


def _get_carryover_rows(
    table: Table, updates: DataFrame, counts_by_file: dict[tuple[str, str], int]
) -> DataFrame:
    """Return the unchanged rows of the files being rewritten. They are not shuffled if there are few updates."""
    slices, file_names = map(set, zip(*counts_by_file, strict=True))
    # The first filter prunes files from the scan. The second is needed because a file name may occur in several slices.
    rows = table.read_slices(slices).filter(col(FILE).isin(file_names))
    rows = rows.filter(
        concat_ws("/", SLICE, FILE).isin(list(map("/".join, counts_by_file)))
    ).drop(SLICE, FILE)
    if not table.keep_first:
        return find_new_rows(rows, updates, table.key)
    if sum(counts_by_file.values()) <= _MAX_BROADCAST_KEYS:
        return find_new_rows(rows, broadcast(updates), table.key)
    return find_new_rows_by_range(table, rows, updates)


def merge_upsert(
    table: Table,
    batch: DataFrame,
    scope: Column | None = None,
    first_by: Sequence[str] = (),
    changed_by: Sequence[str] = (),
) -> int:
    """Upsert the batch: insert new keys and update every column of matched ones. Nothing is deleted.

    With `first_by`, a batch row only updates a stored row that sorts after it by those columns,
    so the result does not depend on batch arrival order. `changed_by` lists change detection
    columns, which differ whenever a row does, so the other stored columns need not be read.

    Only files containing a changed row are rewritten. Replaying a batch writes nothing,
    and a batch of new keys is a plain append.
    """
    if not table.exists():
        return append_new_rows(table, batch)
    stored = table.read_slices()
    stored = stored if scope is None else stored.filter(scope)
    output_dfs, num_inserted = [], 0
    if table.keep_first and table.presorted:
        # Loads that contain no stored keys are appended as is.
        batch_overlap, stored_overlap = _overlapping_load_filters(table, batch, stored)
        new_rows = batch.filter(~batch_overlap)
        batch = batch.filter(batch_overlap)
        stored = stored.filter(stored_overlap)
        if num_inserted := new_rows.count():
            output_dfs.append(new_rows)
        # If the remaining loads only replay stored rows, `changed_by` detects it without shuffling full rows.
        if changed_by and _is_batch_unchanged(batch, stored, table.key, changed_by):
            batch, stored = batch.limit(0), stored.limit(0)
    new = struct(*(first_by or changed_by or batch.columns))
    old = col("_old")
    derived = table.derived()
    upserts = _match_stored_rows(table, batch, stored, new).filter(
        isnull(SLICE) | (new < old if first_by else new != old)
    )
    with materialized(
        upserts.select(*batch.columns, SLICE, FILE).drop(*derived)
    ) as changes:
        counts_by_file = {
            (slice_id, file_name): n
            for slice_id, file_name, n in changes.groupBy(SLICE, FILE).count().collect()
        }
        if counts_by_file:
            output_dfs.append(changes.withColumns(derived).select(*batch.columns))
        num_inserted += counts_by_file.pop((None, None), 0)
        if counts_by_file:
            output_dfs.append(
                _get_carryover_rows(
                    table, changes.filter(isnotnull(SLICE)), counts_by_file
                )
            )
        if output_dfs:
            rows = reduce(DataFrame.unionByName, output_dfs)
            replace(table, presorted=bool(table.keep_first)).append(
                rows, retire_files=counts_by_file
            )
    return num_inserted


def count_rows_by_partition(table: Table, batch: DataFrame) -> dict[str, int]:
    """Count the batch rows in each table partition."""
    return dict(batch.groupBy(table.partition_by).count().collect())


def partition_filter(table: Table, partitions: Iterable[str]) -> Column:
    """Build a merge `scope` filter for a table whose keys never move between partitions."""
    return col(table.partition_by).isin(list(partitions))


def collect_distinct_hours(batch: DataFrame, time_column: str) -> list[datetime]:
    """Collect the batch's distinct wall-clock hours, sorted. The result size is bounded by the time span."""
    return sorted(
        hour
        for (hour,) in batch.select(floor_time(col(time_column), 60))
        .distinct()
        .collect()
    )


def hour_range_filter(
    time_column: str, hours: Sequence[datetime], max_ranges: int = 32
) -> Column:
    """Build a merge `scope` filter for a table clustered by a timestamp that its key determines.

    The hours are covered by at most `max_ranges` ranges, split at the widest gaps, so a late-arriving
    row does not force a small batch to scan everything stored since that row's timestamp.
    """
    widest_gaps = sorted(range(1, len(hours)), key=lambda i: hours[i - 1] - hours[i])[
        : max_ranges - 1
    ]
    scope = lit(False)
    for start, end in pairwise(sorted({0, *widest_gaps, len(hours)})):
        bounds = (hours[start], hours[end - 1] + timedelta(hours=1, microseconds=-1))
        scope |= col(time_column).between(
            *(lit(bound.isoformat()).cast("timestamp_ntz") for bound in bounds)
        )
    return scope


@dataclass(frozen=True)
class LoadResult:
    """The starting watermark and row counts of one load into a table."""

    mark: datetime | None
    batch_rows: int
    rows_inserted: int


Transform = Callable[[DataFrame], DataFrame]
Merge = Callable[[Table, DataFrame], int]


def replace_rows(table: Table, batch: DataFrame) -> int:
    """Overwrite the whole table, across all partitions. This is the merge strategy for a full refresh."""
    if table.keep_first and not table.presorted:
        table, batch = replace(table, presorted=True), find_new_rows_by_range(
            table, batch
        )
    table.replace(batch)
    return table.count(table.slices())


def load_increment(
    table: Table,
    source: DataFrame,
    watermark: datetime | None,
    merge: Merge,
    transform: Transform = lambda batch: batch,
) -> LoadResult:
    """Select the source rows loaded at or after `watermark`, transform them and merge them into the table."""
    batch = source.filter(watermark_filter(watermark))
    row_counts = count_rows_by_partition(table, batch)
    result = LoadResult(
        watermark,
        sum(row_counts.values()),
        merge(table.within(row_counts), transform(batch)),
    )
    log.info(
        "%s: %d new keys in %d rows since %s",
        table.path,
        result.rows_inserted,
        result.batch_rows,
        watermark,
    )
    return result
