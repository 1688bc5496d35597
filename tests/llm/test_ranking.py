import random
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.made_up import create_df
from tripmill.llm.ranking import rank_rows, with_preceding_totals
from tripmill.llm.workers import chunk_by_bytes


def test_running_totals_span_blocks_and_preserve_null_groups(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), pos // 7, pos, rng.randint(-5, 9))
        for pos in range(200)
    ]
    df = create_df(spark, rows, "g string, block int, at int, value bigint")
    totals_df = with_preceding_totals(
        df, ["g"], "block", ["at"], {"before": col("value")}
    )
    expected = {
        pos: sum(
            v for other_g, _, other_pos, v in rows if other_g == g and other_pos < pos
        )
        for g, _, pos, _ in rows
    }
    assert {row.at: row.before for row in totals_df.collect()} == expected


def test_tied_rows_get_different_ranks(spark):
    df = create_df(
        spark,
        [("a", block, 0) for block in (None, 1, 1, 1, 2)],
        "g string, block int, at int",
    )
    assert Counter(
        row.rank for row in rank_rows(df, ["g"], "block", ["at"]).collect()
    ) == Counter(range(5))


def test_chunk_by_bytes_does_not_split_items():
    assert list(chunk_by_bytes(["a", "bb", "cccccc", "", "d"], 3)) == [
        ["a", "bb"],
        ["cccccc"],
        ["", "d"],
    ]
