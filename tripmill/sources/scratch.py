"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized result survives executor loss, is computed only once regardless of how often it is
read, and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripmill.session import is_local
from tripmill.sources.files import PARQUET_OPTIONS, TemporaryDirectory


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
    return sc.getCheckpointDir()


def create_scratch_directory(spark: SparkSession, label: str) -> TemporaryDirectory:
    """Create a shared directory that is deleted when the application exits."""
    return TemporaryDirectory(spark, get_checkpoint_root(spark), label)


def _write_and_read(df: DataFrame, directory: TemporaryDirectory) -> DataFrame:
    df.write.mode("append").options(**PARQUET_OPTIONS).parquet(directory.path)
    return df.sparkSession.read.schema(df.schema).parquet(directory.path)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back. The result is valid until the application exits."""
    return _write_and_read(df, create_scratch_directory(df.sparkSession, "step"))


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    directory = create_scratch_directory(df.sparkSession, "step")
    try:
        yield _write_and_read(df, directory)
    finally:
        directory.remove()


class IterationCheckpointer:
    """Keeps only the latest checkpoint of a loop in which each iteration reads only the previous result."""

    def __init__(self) -> None:
        self._folder: TemporaryDirectory | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the checkpoint from the previous call."""
        previous_directory, self._folder = self._folder, create_scratch_directory(
            df.sparkSession, "pass"
        )
        checkpointed_df = _write_and_read(df, self._folder)
        if previous_directory:
            previous_directory.remove()
        return checkpointed_df
