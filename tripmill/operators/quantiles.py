"""Exact per-group order statistics that avoid sorting a whole group in a single task."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    log1p,
    percentile,
    rint,
    signum,
    when,
)

from tripmill.functions.numbers import integer_divide
from tripmill.sources.scratch import materialize

# Maps a group's size to a 1-based position in ascending sort order.
Position = Callable[[Column], Column]

_BANDS_PER_LOG_UNIT = 512


def quantile_position(numerator: int, denominator: int) -> Position:
    """Return a function computing ceil(size * numerator / denominator) in integer arithmetic."""
    return lambda size: integer_divide(
        size * numerator + (denominator - 1), denominator
    )


LOWER_MEDIAN = quantile_position(1, 2)


def upper_median(size: Column) -> Column:
    """Return the position of the upper median, which equals the lower median when `size` is odd."""
    return LOWER_MEDIAN(size + 1)


def value_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Materialize the count of each value per group as `occurrences`, along with any extra aggregates."""
    return materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("occurrences"), *extra_aggs)
    )


def order_statistics(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return each group's `size` and the value at each requested position, given `value_counts` output.

    Builds a histogram with logarithmic bins about 0.2% wide, which bounds the number of bins per
    group. The histogram locates the bin containing each position, and only that bin's distinct
    values are sorted. Null values are ignored; keys must not be null.
    """
    value = col(value_col).cast("double")
    bin_id = floor(signum(value) * log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    binned_df = counts_df.filter(isnotnull(value_col)).select(
        *keys, value_col, "occurrences", bin_id.alias("_band")
    )

    group_window = Window.partitionBy(*keys)
    histogram_df = binned_df.groupBy(*keys, "_band").agg(
        F.sum("occurrences").alias("_in_band")
    )
    histogram_df = histogram_df.withColumns(
        {
            "size": F.sum("_in_band").over(group_window),
            "_before": F.sum("_in_band").over(group_window.orderBy("_band"))
            - col("_in_band"),
        }
    )
    offsets = {
        name: position(col("size")) - col("_before")
        for name, position in positions.items()
    }
    target_bins_df = histogram_df.filter(
        reduce(
            operator.or_,
            (offset.between(1, col("_in_band")) for offset in offsets.values()),
        )
    )

    cumulative_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    ranked_df = binned_df.join(target_bins_df, [*keys, "_band"]).withColumn(
        "_reached", cumulative_count
    )
    aggs = (
        F.min(when(col("_reached") >= offset, col(value_col))).alias(name)
        for name, offset in offsets.items()
    )
    return ranked_df.groupBy(*keys, "size").agg(*aggs)


def binned_percentile(value: Column, fraction: float | Sequence[float]) -> Column:
    """Return a percentile aggregate with 0.001 precision for narrow-range values, such as logarithms.

    Keeps one counter per bin. Unlike an approximate sketch, it is independent of row order,
    so models fitted with it are reproducible across clusters and retries.
    """
    return percentile(rint(value * 1000) / 1000, fraction)
