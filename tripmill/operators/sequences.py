"""Gap detection and running sums, computed in blocks to avoid sorting a whole group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, shiftright, struct

from tripmill.operators.joins import broadcast_if_small
from tripmill.sources.scratch import materialize


def find_gaps(
    df: DataFrame, key: str, position_col: str, block_bits: int = 16
) -> DataFrame:
    """Return each key's missing ranges (`gap_start` to `gap_end`) between 1 and its maximum position.

    Positions must be unique within a key. Each block is aggregated to its min, max and count
    before the shuffle. This finds the gaps between blocks and shows most blocks to be contiguous,
    so only blocks with internal gaps need their rows sorted.
    """
    positions_df = df.filter(col(position_col) >= 1).select(
        key, position_col, shiftright(position_col, block_bits).alias("_block")
    )
    block_aggs = (
        F.min(position_col).alias("_first"),
        F.max(position_col).alias("_last"),
        count("*").alias("_rows"),
    )
    blocks_df = materialize(positions_df.groupBy(key, "_block").agg(*block_aggs))
    prev_block_end = lag("_last", default=0).over(
        Window.partitionBy(key).orderBy("_block")
    )
    inter_block_df = blocks_df.select(
        key, prev_block_end.alias("_before"), col("_first").alias("_after")
    )

    gap_blocks_df = broadcast_if_small(
        materialize(blocks_df.filter(col("_rows") <= col("_last") - col("_first")))
    )
    prev_position = lag(position_col).over(
        Window.partitionBy(key, "_block").orderBy(position_col)
    )
    intra_block_df = positions_df.join(
        gap_blocks_df, [key, "_block"], "left_semi"
    ).select(key, prev_position, position_col)

    gaps_df = inter_block_df.union(intra_block_df).filter(
        col("_after") - col("_before") > 1
    )
    return gaps_df.select(
        key,
        (col("_before") + 1).alias("gap_start"),
        (col("_after") - 1).alias("gap_end"),
    )


def peak_running_sum(
    deltas_df: DataFrame, key: str, time_col: str, block: Column
) -> DataFrame:
    """Return each key's maximum running sum of `delta` (`peak`), the time it is first reached
    (`peak_at`), and the sum of all positive deltas (`arrivals`).

    Deltas with the same timestamp are applied together. `block` must be non-decreasing in `time_col`.
    The running sum is computed within each block, then offset by the total of all preceding blocks.
    """
    net_deltas_df = deltas_df.groupBy(key, time_col).agg(
        F.sum("delta").alias("delta"),
        F.sum(greatest("delta", lit(0))).alias("arrivals"),
    )
    running_sum = F.sum("delta").over(
        Window.partitionBy(key, "_block").orderBy(time_col)
    )
    running_df = net_deltas_df.withColumn("_block", block).withColumn(
        "_level", running_sum
    )
    # Negate the running sum so that min() picks the peak and breaks ties by earliest timestamp.
    blocks_df = running_df.groupBy(key, "_block").agg(
        F.sum("delta").alias("delta"),
        F.sum("arrivals").alias("arrivals"),
        F.min(struct((-col("_level")).alias("depth"), col(time_col).alias("at"))).alias(
            "_top"
        ),
    )
    block_offset = F.sum("delta").over(Window.partitionBy(key).orderBy("_block")) - col(
        "delta"
    )
    adjusted_df = blocks_df.withColumn(
        "_top", struct((col("_top.depth") - block_offset).alias("depth"), "_top.at")
    )
    peaks_df = adjusted_df.groupBy(key).agg(
        F.sum("arrivals").alias("arrivals"), F.min("_top").alias("_top")
    )
    return peaks_df.select(
        key,
        "arrivals",
        (-col("_top.depth")).alias("peak"),
        col("_top.at").alias("peak_at"),
    )
