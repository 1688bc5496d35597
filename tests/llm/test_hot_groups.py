"""Data skew tests: rows with a hot key must be spread across tasks. All pages and texts are synthetic."""

import math

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tripmill.llm.language_model import train_language_model
from tripmill.llm.queries import web_archive_round_trip
from tripmill.llm.warc import Archive
from tripmill.session import clone_session

PAGES, COPIES = 900, 600


@pytest.fixture
def shuffling(spark, monkeypatch):
    """A session that forces shuffle joins and disables AQE, so partitions are not coalesced or split."""
    monkeypatch.setattr("tripmill.operators.joins._stored_bytes", lambda df: 1 << 50)
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
    }
    return clone_session(spark, settings)


@pytest.fixture
def pages(shuffling):
    html_expr = f"concat('<p>', greatest(id, {COPIES - 1}), '</p>') AS html"
    return shuffling.range(PAGES).selectExpr(
        "id AS page_id", "concat('https://example.org/', id) AS url", html_expr
    )


def count_rows_per_partition(df) -> list[int]:
    return [
        n_rows
        for _, n_rows in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]


def test_restores_duplicate_pages_without_partition_skew(shuffling, pages, tmp_path):
    archive = Archive(shuffling, str(tmp_path))
    archive.write(pages)
    restored = archive.read_pages(archive.index())
    assert sorted(restored.collect()) == sorted(pages.collect())
    assert max(count_rows_per_partition(restored)) < COPIES / 3


def test_resolves_revisit_records_without_partition_skew(shuffling, pages, tmp_path):
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    resolved = web_archive_round_trip(shuffling, str(tmp_path)).filter(
        col("payload_bytes") > 0
    )
    partition_sizes = count_rows_per_partition(resolved)
    assert sum(partition_sizes) == PAGES and max(partition_sizes) < COPIES / 3


def test_hot_word_outside_head_vocabulary_is_counted_in_every_document(shuffling):
    docs = shuffling.range(PAGES).selectExpr(
        "id AS doc_id", "concat(repeat('w', 100), ' own', id) AS text"
    )
    scores = train_language_model(docs, head_words=1).score(docs).collect()
    n_tokens, vocab_size = 3 * PAGES, PAGES + 2
    expected = math.log10((PAGES + 1) ** 2 * 2 / (n_tokens + vocab_size + 1) ** 3)
    assert sorted(row.doc_id for row in scores) == list(range(PAGES))
    assert all(
        row.n_known == 3 and row.base_score == pytest.approx(expected) for row in scores
    )
