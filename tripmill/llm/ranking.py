"""Running totals and row numbers within groups that may be heavily skewed."""

import operator
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct


def with_preceding_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
    agg_func: Callable[[Column], Column] = F.sum,
    combine: Callable[[Column, Column], Column] = operator.add,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add each of `values` aggregated with `agg_func` over the group's preceding rows; 0 for the first row.

    Rows are ordered by `block_col`, then by `order_cols`. Each block of a group is sorted separately,
    then offset by the totals of the preceding blocks. Block totals come from a second scan of `df`,
    or from `outline`: a projection of the same rows with only the columns the totals need.
    """

    def preceding_total(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(agg_func(value).over(window), lit(0))

    # A struct join key is null-safe: structs compare equal even when their fields are null.
    block_key = struct(*group_cols, block_col).alias("_cell")
    block_totals = (df if outline is None else outline).groupBy(*group_cols, block_col)
    block_totals = block_totals.agg(
        *(agg_func(value).alias(name) for name, value in values.items())
    )
    block_offsets = struct(
        *(
            preceding_total(col(name), group_cols, [block_col]).alias(name)
            for name in values
        )
    )
    joined = df.select("*", block_key).join(
        block_totals.select(block_key, block_offsets.alias("_carried")).hint(
            "shuffle_hash"
        ),
        "_cell",
    )
    totals = {
        name: combine(
            col("_carried")[name], preceding_total(values[name], ["_cell"], order_cols)
        )
        for name in values
    }
    return joined.withColumns(totals).drop("_cell", "_carried")


def rank_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    block_col: str,
    order_cols: Sequence[str],
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add `rank`, a consecutive zero-based row number within each group. Tied rows get different ranks."""
    return with_preceding_totals(
        df, group_cols, block_col, order_cols, {"rank": lit(1)}, outline=outline
    )


def assign_rank_ranges(
    ranked: DataFrame, rank_ranges: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to the range in its group that contains its rank, and add `place`, its offset in that range.

    A range covers `size` ranks starting at `first_rank`.
    """
    joined = ranked.join(rank_ranges, list(group_cols)).withColumn(
        "place", col("rank") - col("first_rank")
    )
    return joined.filter((col("place") >= 0) & (col("place") < col("size")))
