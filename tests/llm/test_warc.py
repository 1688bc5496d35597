"""All pages and URLs in these tests are synthetic."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tripmill.llm.warc import Archive, plan_reads

PAGES_SCHEMA = "page_id bigint, url string, html string"
PAGE_ROWS = [
    *((i, f"http://example.com/{i}", html) for i, html in enumerate(EDGE_CASE_TEXTS)),
    *((20 + i, f"http://example.com/copy/{i}", "<p>same</p>") for i in range(10)),
    (
        40,
        "http://example.com/é x\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    *[(41, None, generate_text(1, 50))] * 2,
    (None, "http://example.com/nameless", "<p>same</p>"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("web archive")
    pages = add_conflicting_columns(
        create_df(spark, PAGE_ROWS, PAGES_SCHEMA), "digest", "payload", "original"
    )
    Archive(spark, str(archive_dir)).write(
        pages, datetime(2025, 1, 2, tzinfo=timezone.utc), max_file_bytes=2000
    )
    return archive_dir


def test_index_points_to_complete_valid_warc_records(spark, folder):
    index = Archive(spark, str(folder)).index().collect()
    digests = [
        base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        for *_, html in PAGE_ROWS
    ]
    expected = [
        (page_id, url, digest)
        for (page_id, url, _), digest in zip(PAGE_ROWS, digests, strict=True)
    ]
    assert Counter((row.page_id, row.url, row.digest) for row in index) == Counter(
        expected
    )
    assert sum(row.length for row in index) == sum(
        path.stat().st_size for path in (folder / "records").iterdir()
    )
    for row in index:
        record = gzip.decompress(
            (folder / "records" / row.file).read_bytes()[
                row.offset : row.offset + row.length
            ]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        lines = header.decode("ascii").split("\r\n")
        assert (
            lines[:2] == ["WARC/1.1", f"WARC-Type: {row.record_type}"]
            and "WARC-Type: forged" not in lines
        )
        assert {
            f"Content-Length: {len(block) - 4}",
            "WARC-Date: 2025-01-02T00:00:00Z",
        } <= set(lines)
        assert row.offset < 2000


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, folder):
    archive = Archive(spark, str(folder))
    expected = []
    for page_id, _, html in PAGE_ROWS:
        max_id = max(
            other_id
            for other_id, _, other_html in PAGE_ROWS
            if (other_html or "") == (html or "") and other_id is not None
        )
        fields = (
            ("response", None, (html or "").encode())
            if page_id == max_id
            else ("revisit", max_id, None)
        )
        expected.append((page_id, *fields))
    records = archive.read(archive.index()).select(
        "page_id", "record_type", "refers_to", "payload"
    )
    assert Counter(map(tuple, records.collect())) == Counter(expected)


def test_read_pages_restores_selected_pages_and_ignores_orphan_files(spark, folder):
    (folder / "records" / "left-by-a-lost-executor.warc.gz").touch()
    archive = Archive(spark, str(folder))
    pages = archive.read_pages(archive.index().filter("page_id IN (0, 12, 21, 40, 41)"))
    expected = [
        (page_id, url, html or "")
        for page_id, url, html in PAGE_ROWS
        if page_id in (0, 12, 21, 40, 41)
    ]
    assert Counter(map(tuple, pages.collect())) == Counter(expected)


def test_plan_reads_coalesces_nearby_records(spark):
    locations = [
        ("a", *byte_range)
        for byte_range in [(25, 5), (0, 10), (10, 10), (10, 10), (36, 70), (106, 4)]
    ]
    locations += [("b", 5, 1), (None, 1, 1)]
    reads = plan_reads(
        create_df(spark, locations, "file string, offset bigint, length bigint"),
        max_gap=5,
        stripe_bytes=100,
    )
    actual = sorted(
        (*read[:3], [record.offset for record in read.records])
        for read in reads.collect()
    )
    assert actual == [
        ("a", 0, 30, [0, 10, 25]),
        ("a", 36, 106, [36]),
        ("a", 106, 110, [106]),
        ("b", 5, 6, [5]),
    ]


@pytest.mark.usefixtures("any_join_plan")
def test_small_payloads_are_not_deduplicated_and_corruption_is_detected(
    spark, tmp_path
):
    archive = Archive(spark, str(tmp_path))
    pages = create_df(
        spark, [(n, "u", "é" * (n // 2)) for n in range(2, 6)], PAGES_SCHEMA
    )
    archive.write(pages, min_revisit_bytes=4)
    assert [
        row.page_id
        for row in archive.index().filter("record_type = 'revisit'").collect()
    ] == [4]
    with pytest.raises(AnalysisException, match="already exists"):
        archive.write(pages)
    # Deliberately corrupt one WARC file.
    warc_file = next((tmp_path / "records").iterdir())
    warc_file.write_bytes(
        warc_file.read_bytes()[:40] + b"rot" + warc_file.read_bytes()[43:]
    )
    with pytest.raises(PythonException):
        archive.read(archive.index()).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(create_df(spark, [], PAGES_SCHEMA))
    assert archive.read(archive.index()).collect() == []
