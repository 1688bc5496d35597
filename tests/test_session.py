"""Tests for the SparkSession helpers."""

import pytest
from pyspark.sql import SparkSession

from tripmill.session import run_concurrently, clone_session


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    SparkSession.builder.config("spark.executor.cores", "3").getOrCreate()
    clone = clone_session(spark, {"spark.sql.caseSensitive": "true"})
    assert clone.conf.get("spark.sql.parquet.outputTimestampType") == "TIMESTAMP_MICROS"
    assert [
        session.conf.get("spark.sql.caseSensitive") for session in (spark, clone)
    ] == ["false", "true"]
