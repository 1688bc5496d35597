"""Indexed WARC archives that support reading any subset of pages with byte-range reads.

An archive is a directory with WARC files under `records` and a Parquet table under `index`. Each
task attempt writes uniquely named files, and Spark commits the index rows of only one attempt, so
orphaned files from a lost executor are never read.

Tasks access the files through `pyarrow.fs`, on a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    conv,
    count,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    lpad,
    regexp_extract_all,
    sha1,
    sort_array,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripmill.llm.rows import utf8
from tripmill.llm.warc_records import (
    REVISIT_PROFILE,
    Record,
    sanitize_target_uri,
    decode_record,
    encode_record,
)
from tripmill.llm.workers import CHUNK_BYTES, chunk_by_bytes, prepare_workers
from tripmill.operators.joins import join_group_summary
from tripmill.session import get_initial_shuffle_partitions
from tripmill.sources.files import PARQUET_OPTIONS, Location

MAX_FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
STRIPE_BYTES = 4 << 20

_PAGE_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    _PAGE_FIELDS | {"refers_to": pa.int64(), "payload": pa.binary()}
)
_ROW_BYTES = 256


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in base32, the conventional WARC encoding."""
    hex_chunks = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    base32hex = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _record_id(page: dict, digest: str) -> str:
    name = f"{sanitize_target_uri(page['url'])} {page['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _page_to_record(page: dict, date: str) -> Record:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": sanitize_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return Record(fields, b"" if original else page["payload"])


def _write_files(
    records_uri: str, date: str, max_file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    fs, path = _open_folder(records_uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            for page in chain([first_page], pages):
                record = _page_to_record(page, date)
                length = stream.write(encode_record(record, len(page["payload"])))
                entry = (
                    page["page_id"],
                    page["url"],
                    record.fields["WARC-Type"],
                    page["digest"],
                    filename,
                    offset,
                    length,
                )
                yield dict(zip(_INDEX_SCHEMA.names, entry, strict=True))
                offset += length
                if offset >= max_file_bytes:
                    break


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "refers_to": refers_to,
        "payload": record.payload if fields["WARC-Type"] == "response" else None,
    }


def _read_ranges(records_uri: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    fs, path = _open_folder(records_uri)
    for filename, byte_ranges in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
    ):
        with fs.open_input_file(f"{path}/{filename}") as source:
            for byte_range in byte_ranges:
                data = source.read_at(
                    byte_range["end"] - byte_range["start"], byte_range["start"]
                )
                for record in byte_range["records"]:
                    start = record["offset"] - byte_range["start"]
                    yield _record_to_row(
                        decode_record(data[start : start + record["length"]])
                    )


def _map_to_rows(df: DataFrame, func: partial, schema: pa.Schema) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_bytes(
            func(batches), size=lambda row: _ROW_BYTES + len(row.get("payload") or b"")
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def plan_reads(
    index_df: DataFrame, max_gap: int = MAX_GAP_BYTES, stripe_bytes: int = STRIPE_BYTES
) -> DataFrame:
    """Coalesce index rows into byte ranges (`file`, `start`, `end`), each with its sorted `records`.

    Records at most `max_gap` bytes apart are merged into one range. All records in a range start
    in the same file stripe, which bounds the read size and distributes large files across tasks.
    """
    stripe_keys = ["file", "stripe"]
    end_offset = col("offset") + col("length")
    locations = index_df.select("file", "offset", "length").dropna().distinct()
    # Index rows are far smaller than the records they reference, so AQE must not coalesce these partitions.
    num_partitions = max(
        get_initial_shuffle_partitions(index_df.sparkSession),
        2 * index_df.sparkSession.sparkContext.defaultParallelism,
    )
    locations = locations.withColumn(
        "stripe", expr(f"offset div {stripe_bytes}")
    ).repartition(num_partitions, *stripe_keys)
    window = Window.partitionBy(*stripe_keys).orderBy("offset")
    locations = locations.withColumn(
        "jump", col("offset") - lag(end_offset).over(window) > max_gap
    )
    byte_ranges = locations.withColumn("read", count_if("jump").over(window)).groupBy(
        *stripe_keys, "read"
    )
    records = sort_array(collect_list(struct("offset", "length"))).alias("records")
    byte_ranges = byte_ranges.agg(
        F.min("offset").alias("start"), F.max(end_offset).alias("end"), records
    )
    return byte_ranges.select("file", "start", "end", "records").sortWithinPartitions(
        "file", "start"
    )


class Archive:
    """An indexed WARC archive stored in a single directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._index = f"{path}/index"
        self._records = Location(spark, f"{path}/records").uri()

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        max_file_bytes: int = MAX_FILE_BYTES,
    ) -> None:
        """Write one record per row of `pages` (`page_id`, `url`, `html`). The archive must not exist yet.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is
        written as a response record, and the others as revisit records that reference it. Smaller
        payloads are always responses. Files roll over after the record that reaches `max_file_bytes`.

        Null HTML is written as an empty payload and a null URL as `about:blank`. Payloads are never
        truncated. Null IDs sort lowest. Duplicate rows each produce a record, and all rows tied for
        the largest ID are responses. Other columns are ignored. Empty input produces an empty index
        and no WARC files.
        """
        date = (
            (captured_at or datetime.now())
            .astimezone(timezone.utc)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        pages = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            utf8("html").alias("payload"),
        )
        pages = pages.withColumn("digest", payload_digest(col("payload")))
        payloads = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "digest"
        )
        payloads = payloads.agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        duplicates = payloads.where(col("copies") > 1).drop("copies")
        pages = join_group_summary(pages, duplicates, ["digest"], spread_by=["page_id"])
        is_original = col("page_id").eqNullSafe(col("original.page_id"))
        pages = pages.withColumn("original", when(~is_original, col("original")))
        index_df = _map_to_rows(
            pages,
            partial(_write_files, self._records, date, max_file_bytes),
            _INDEX_SCHEMA,
        )
        index_df.write.options(**PARQUET_OPTIONS).parquet(self._index)

    def index(self) -> DataFrame:
        """Return one row per record: `page_id`, `url`, `record_type`, payload `digest`, `file`, `offset` and `length`."""
        return self._spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            self._index
        )

    def read(
        self,
        index_df: DataFrame,
        max_gap: int = MAX_GAP_BYTES,
        stripe_bytes: int = STRIPE_BYTES,
    ) -> DataFrame:
        """Read each record referenced by the given index rows once, without resolving revisits.

        Responses have a `payload`, and revisits have the original page's ID in `refers_to`. Rows
        with a null file, offset or length are skipped. A corrupt record fails the job.
        """
        return _map_to_rows(
            plan_reads(index_df, max_gap, stripe_bytes),
            partial(_read_ranges, self._records),
            _RECORDS_SCHEMA,
        )

    def read_pages(self, index_df: DataFrame) -> DataFrame:
        """Return `page_id`, `url` and `html` for the given index rows.

        Each payload is read only once, and pages that share it are distributed across tasks.
        Duplicate rows are preserved. Rows whose digest is null or not in the archive are dropped.
        """
        responses = self.index().where(col("record_type") == "response")
        locations = responses.groupBy("digest").agg(
            F.min(struct("file", "offset", "length")).alias("place")
        )
        selected_locations = locations.join(
            index_df.select("digest").distinct(), "digest"
        ).select("place.*")
        payloads = self.read(selected_locations).select(
            "digest", col("payload").cast("string").alias("html")
        )
        # Never broadcast the HTML: its on-disk size is a poor estimate of its in-memory size.
        pages = index_df.select("page_id", "url", "digest")
        pages = join_group_summary(
            pages,
            payloads,
            ["digest"],
            spread_by=["page_id", "url"],
            max_broadcast_rows=0,
        )
        return pages.where(isnotnull("html")).drop("digest")
