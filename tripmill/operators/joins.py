"""Dimension, skew and group-summary joins. Every broadcast is guarded by a size check."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripmill.session import get_initial_shuffle_partitions
from tripmill.sources.scratch import materialize

MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_HASHES = 4_000_000
_SALT_BUCKETS = 1 << 16
_MAX_SHARES, _BUCKETS_PER_SHARE = 1 << 14, 16
_ONE_SIDED_JOINS = ("inner", "left", "left_semi", "left_anti")


def _stored_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the files backing `df` are small. Does not trigger a Spark job.

    Larger inputs fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(df) if _stored_bytes(df) <= max_bytes else df


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    outline: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `df`, whose join keys may be heavily skewed, to a materialized `lookup_df`.

    Equivalent to `df.join(lookup_df, keys, how)`. A small lookup is broadcast. Otherwise, rows are
    counted per hash bucket of the join keys, using either a second scan of `df` or `outline`, a
    key-only projection of the same rows. Buckets above the target row count are salted in
    proportion to their size using a hash of `spread_by`, and only their lookup rows are
    replicated. This grows the lookup by about 1/16 at most. There are always fewer skewed
    buckets than target splits, so the list of skewed buckets is safe to broadcast.
    """
    if how not in _ONE_SIDED_JOINS:
        raise ValueError(
            f"a salted join is one of {', '.join(_ONE_SIDED_JOINS)}, not {how}"
        )
    if _stored_bytes(lookup_df) <= max_broadcast_bytes:
        return df.join(broadcast(lookup_df), list(keys), how)
    num_splits = min(4 * get_initial_shuffle_partitions(df.sparkSession), _MAX_SHARES)
    # Cast to a common type first, since equal numbers of different types hash differently.
    key_hash = xxhash64(*(col(key).try_cast(df.schema[key].dataType) for key in keys))
    bucket = pmod(key_hash, lit(num_splits * _BUCKETS_PER_SHARE))
    counts_df = materialize(
        (df if outline is None else outline).groupBy(bucket.alias("_bucket")).count()
    )
    target_rows = 1 + (counts_df.agg(F.sum("count")).first()[0] or 0) // num_splits
    skewed_buckets_df = counts_df.filter(col("count") > target_rows).select(
        "_bucket", ceil(col("count") / target_rows).alias("_salts")
    )

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = input_df.join(
            broadcast(skewed_buckets_df), bucket == col("_bucket"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_bucket", "_salts")

    num_salts = coalesce("_salts", lit(1))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return (
        add_salt(df, pmod(xxhash64(*spread_by), num_salts))
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def resolve_dimension_key(
    df: DataFrame, dimension_df: DataFrame, key: str, unknown_key: int = -1
) -> DataFrame:
    """Replace keys that are null or missing from the dimension with `unknown_key`."""
    # Distinct keys cannot duplicate rows, which also lets Spark eliminate the join when the key is unused.
    members_df = dimension_df.select(col(key).alias("_member")).distinct()
    join_key = col(key).try_cast(dimension_df.schema[key].dataType)
    joined_df = df.join(
        broadcast_if_small(members_df), join_key == col("_member"), "left"
    )
    return joined_df.withColumn(key, coalesce("_member", lit(unknown_key))).drop(
        "_member"
    )


@dataclass(frozen=True)
class DimensionRole:
    """A role played by a dimension: the fact's foreign key and the prefix for the dimension's attributes."""

    foreign_key: str
    dimension: DataFrame
    key: str
    prefix: str = ""


def join_dimensions(fact_df: DataFrame, roles: Sequence[DimensionRole]) -> DataFrame:
    """Left-join the attributes of each dimension role, preserving unmatched fact rows."""
    for role in roles:
        attribute_cols = [name for name in role.dimension.columns if name != role.key]
        attributes_df = role.dimension.select(role.key, *attribute_cols).toDF(
            "_member", *(role.prefix + name for name in attribute_cols)
        )
        condition = col(role.foreign_key) == col("_member")
        fact_df = fact_df.join(
            broadcast_if_small(attributes_df), condition, "left"
        ).drop("_member")
    return fact_df


def _join_null_safe(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()),
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def prefilter_by_keys(
    df: DataFrame,
    predicate: Column,
    keys: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Keep rows that share a key with any row matching a selective `predicate`, without shuffling `df`.

    This shrinks the input to a downstream aggregation. It is a null-safe broadcast semi join on key
    hashes, so false positives are possible. With too many hashes, no rows are dropped. `df` is scanned twice.
    """
    key_hash = xxhash64(*keys)
    hashes_df = materialize(
        df.filter(predicate).select(key_hash.alias("_wanted")).distinct()
    )
    if hashes_df.count() > max_broadcast_rows:
        return df
    return df.join(broadcast(hashes_df), key_hash == col("_wanted"), "left_semi")


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow `summary_df`, unique on `keys`, to a potentially skewed `df`.

    This replaces a window aggregate, which would process each group in a single task. The summary
    is materialized first and broadcast if it is small. Otherwise, rows are salted with a hash of
    `spread_by`, which should have high cardinality within a key, and each summary row is
    replicated only for the salts present for its key. Hot keys are thus spread across all tasks
    without inflating other keys. The join is null-safe. `df` may be scanned twice.
    """
    summary_df = materialize(summary_df)
    if (
        _stored_bytes(summary_df) <= MAX_BROADCAST_BYTES
        and summary_df.count() <= max_broadcast_rows
    ):
        return _join_null_safe(df, broadcast(summary_df), keys, "left")
    salted_df = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(_SALT_BUCKETS)))
    replicated_df = _join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), summary_df, keys, "inner"
    )
    return _join_null_safe(salted_df, replicated_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )
