"""Shared corpus fixtures for the text operator tests."""

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    return made_up.edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return made_up.create_df(spark, rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return made_up.create_df(spark, [])


@pytest.fixture(params=["broadcast", "shuffled"])
def any_join_plan(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with the salted shuffle joins used for large inputs."""
    config_key = "spark.sql.autoBroadcastJoinThreshold"
    original_threshold = spark.conf.get(config_key)
    if request.param == "shuffled":
        monkeypatch.setattr(
            "tripmill.operators.joins._stored_bytes", lambda df: 1 << 50
        )
        spark.conf.set(config_key, "-1")
    yield
    spark.conf.set(config_key, original_threshold)
