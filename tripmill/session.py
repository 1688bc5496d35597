"""SparkSession creation, configuration and utilities."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_PARTITION_BYTES_CONF = "spark.sql.files.maxPartitionBytes"
_LEAST_SPLITS = "spark.sql.files.minPartitionNum"
_SPLITS_PER_CORE = 16


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces them."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings this library requires to an existing session.

    Spark's default Parquet timestamp encoding has no statistics, so watermark filters could not
    skip files. By default, a duplicate key in a variant value makes the whole record unreadable.
    Trips expand to over ten times their stored size in the pre-write sort, which would spill at
    Spark's default split size. A split size set by the caller is preserved.
    """
    if spark.conf.get(_MAX_PARTITION_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_PARTITION_BYTES_CONF, 32 << 20)
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def tuned(spark: SparkSession, settings: dict[str, int]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session.

    Jobs started concurrently in other threads also see them, so they must not affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Temporarily read files with several input splits per core instead of one.

    Use this when rows are expensive to process: a filter may leave most splits empty and most cores idle.
    """
    return tuned(
        spark, {_LEAST_SPLITS: _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism}
    )


def clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Create a session with the same SparkContext and settings plus `overrides`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        # A builder that reused an existing session may have left settings that cannot be modified at runtime.
        if new_session.conf.isModifiable(key) or not key.startswith("spark."):
            new_session.conf.set(key, value)
    return new_session


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session whose time zone defaults to UTC.

    Omit `master` under spark-submit. On a cluster with no shuffle partition count configured, shuffles
    start with enough partitions for a full refresh, and AQE coalesces them for smaller jobs.
    """
    builder = SparkSession.builder.appName("tripmill")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        # Recording a Python call site for every column expression slows down wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One build generates more classes than the default codegen cache holds, causing recompilation.
        "spark.sql.codegen.cache.maxEntries": "2000",
    }
    spark = builder.config(map=defaults | (settings or {})).getOrCreate()
    if not is_local(spark) and spark.conf.getAll.keys().isdisjoint(
        {"spark.sql.shuffle.partitions", _INITIAL_PARTITIONS_CONF}
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, 16_384)
    return configure_session(spark)


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the column expressions returned by `build`, per SparkContext.

    Each expression node costs several JVM calls, which adds up to most of a second for a wide
    projection. Expressions hold no data and can be reused with any DataFrame.
    """
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Small jobs are dominated by planning and commits, which overlap well. All jobs finish before
    the first failure is raised, so none keeps writing in the background.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
