"""Deduplication and top-N-per-group operators.

Filtering directly on `row_number` lets Spark apply a per-group limit in each map task, before the
shuffle. Even a hot key with a third of all rows sends only `n` rows per task to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

_SAMPLE_FRACTION = 0.001
_CROWD, _MAX_CROWDS = 50_000, 1000


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`."""
    return top_per_group(df, keys, order_by, 1, "_copy").drop("_copy")


def dedup_keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on `keys`, keeping the latest row by `time_column`. Break ties by `tiebreakers`, ascending."""
    return dedup_keep_first(df, keys, [desc(time_column), *tiebreakers])


def dedup_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Deduplicate only the hot keys, keeping their first row. Return the result and its estimated row count.

    This avoids skew in a range shuffle, where Spark applies no map-side group limit. Sampling is
    used only to detect hot keys; all rows of other keys are kept. `df` is read up to three times.
    """
    key_hash = xxhash64(*keys)
    sample_counts = (
        df.select(key_hash.alias("hash"))
        .sample(_SAMPLE_FRACTION, 0)
        .rollup("hash")
        .count()
    )
    top_counts = (
        sample_counts.filter(col("count") >= _CROWD * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
        .limit(_MAX_CROWDS)
    )
    hot_key_counts = dict(top_counts.collect())
    estimated_rows = int(
        (hot_key_counts.pop(None, 0) - sum(hot_key_counts.values())) / _SAMPLE_FRACTION
    )
    if not hot_key_counts:
        return df, estimated_rows
    is_hot_key = key_hash.isin(list(hot_key_counts))
    return (
        df.filter(~is_hot_key).union(
            dedup_keep_first(df.filter(is_hot_key), keys, order_by)
        ),
        estimated_rows,
    )
