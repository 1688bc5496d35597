"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import SqlOracle
from tripmill.lake import Export, Lake
from tripmill.plans.build import build
from tripmill.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:TieredStopAtLevel=1",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def awkward_export(data_root, tmp_path_factory) -> str:
    """The sf0.001 tables plus synthetic edge cases, including one trip that makes up a third of all rows."""
    return made_up.write_edge_case_export(
        data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_export(data_root, tmp_path_factory) -> str:
    """Empty tables with the same schemas as the sf0.001 export."""
    return made_up.write_empty_export(
        data_root / "sf0.001", tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def answers(awkward_export) -> SqlOracle:
    return SqlOracle(awkward_export)


def _build_test_lake(spark, export_dir: str, root: Path) -> Lake:
    test_lake = Lake(spark, str(root))
    sources = Export(spark, export_dir)
    for name in ("bronze_trips", "zone_lookup"):
        test_lake.table(name).replace(sources.scan(name))
    build(test_lake, sources)
    return test_lake


@pytest.fixture(scope="session")
def awkward_lake(spark, awkward_export, tmp_path_factory) -> Lake:
    """A lake built from the edge-case export. Tests must treat it as read-only."""
    return _build_test_lake(
        spark, awkward_export, tmp_path_factory.mktemp("awkward_lake")
    )


@pytest.fixture(scope="session")
def empty_lake(spark, empty_export, tmp_path_factory) -> Lake:
    return _build_test_lake(spark, empty_export, tmp_path_factory.mktemp("empty_lake"))


@pytest.fixture(scope="session")
def city_lake(spark, data_root, tmp_path_factory) -> Lake:
    """A lake with enough typical trips for model training. Tests must treat it as read-only."""
    return _build_test_lake(
        spark, str(data_root / "sf0.01"), tmp_path_factory.mktemp("city_lake")
    )
