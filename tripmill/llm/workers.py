"""Helpers for running NumPy code over texts on executors, in size-bounded chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from tripmill.llm.rows import utf8
from tripmill.sources.files import Location
from tripmill.sources.scratch import create_scratch_directory

CHUNK_BYTES = 1 << 20
_ARCHIVE = "tripmill.zip"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and limit the Arrow batch size, skipping any step already done."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    if not any(path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("tripmill"), "tripmill"
            ):
                archive.writestr(name, source)
        archive_location = Location(
            spark, f"{create_scratch_directory(spark, 'code').path}/{_ARCHIVE}"
        )
        archive_location.publish(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_location.uri())


def chunk_by_bytes(
    items: Iterable, max_bytes: int = CHUNK_BYTES, size: Callable[..., int] = len
) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each once it reaches `max_bytes`. Items are never split."""
    chunk, buffered_bytes = [], 0
    for item in items:
        chunk.append(item)
        buffered_bytes += size(item)
        if buffered_bytes >= max_bytes:
            yield chunk
            chunk, buffered_bytes = [], 0
    if chunk:
        yield chunk


def map_texts(
    spark: SparkSession,
    func: Callable[[list[bytes]], Iterable],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF. `func` takes a list of UTF-8 texts and returns one value per text."""
    prepare_workers(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(chunk), return_type)
                for chunk in chunk_by_bytes(texts.to_pylist(), chunk_bytes)
            ]
        )

    return arrow_udf(process_batch, from_arrow_type(return_type))(utf8())
