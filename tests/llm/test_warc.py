"""Tests for writing and reading WARC files. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import io
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource as api
from pyspark.sql.functions import col
from pyspark.sql.types import LongType, StringType, StructType

from barloom.llm import jobs, joins, warc, warc_records
from barloom.llm.warc_source import WarcReader
from tests.support import make_df, rows_of

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string"
CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def make_warc_record(warc_type: str, block: bytes, extra_headers: str = "") -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\n{extra_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    fake_header = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    long_html = "ü" * 3_000_000
    html_by_id = {
        1: "same",
        9: "same",
        5: "same",
        2: None,
        3: "",
        4: fake_header,
        -6: long_html,
        None: "same",
    }
    rows = [
        (page_id, "http://a/\r\nWARC-Type: x" if page_id == 9 else None, html, "x")
        for page_id, html in html_by_id.items()
    ]
    make_df(spark, [*rows, rows[0], rows[1]], PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    original_ids = {1: 9, 5: 9, None: 9, 2: 3}
    expected = [
        (
            page_id,
            len((html_by_id[page_id] or "").encode()),
            digest(html_by_id[page_id]),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id in (None, -6, 1, 1, 2, 3, 4, 5, 9, 9)
    ]
    assert (
        rows_of(jobs.warc_round_trip(spark, str(tmp_path), out_dir=f"{tmp_path}/a b"))
        == expected
    )
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "a b" / "archives").iterdir()
    )
    assert (
        archive_bytes.count(b"same") == 2
        and archive_bytes.count(b"WARC-Refers-To: <urn:uuid:") == 5
    )


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_warc(
        warc.build_page_records(make_df(spark, [], PAGES_SCHEMA), CAPTURED_AT),
        str(tmp_path / "none"),
    )
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark):
    pages = make_df(
        spark,
        [(n, "u", html, None) for n, html in enumerate(["ab", "ab", "abc", "abc"])],
        PAGES_SCHEMA,
    )
    records = warc.build_page_records(pages, CAPTURED_AT, min_revisit_bytes=3)
    assert rows_of(records.filter("warc_type = 'revisit'"), "page_id", "warc_date") == [
        (2, "2024-05-06T00:00:00Z")
    ]


def test_reads_external_archives_without_leaking_filters_between_queries(
    spark, tmp_path
):
    records = [
        make_warc_record("warcinfo", b"about"),
        make_warc_record("resource", b"body", "X-Note: one\r\n two\r\n"),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "left-by-a-lost-task.warc.gz.draft").write_bytes(
        gzip.compress(records[1])
    )

    df = warc.read_warc(
        spark, str(tmp_path), col("content_length") > 0, more_headers="x_note string"
    )
    assert (
        rows_of(df.filter("warc_type = 'resource'"), "x_note", "payload")
        == [("one two", b"body")] * 3
    )
    assert df.count() == 6
    assert " Filter " not in df._jdf.queryExecution().executedPlan().toString()


def test_corrupt_archive_raises_unless_skip_corrupt_is_set(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record("resource", b"whole")
        + make_warc_record("resource", b"x" * 99)[:-50]
    )
    with pytest.raises(Exception, match="cut.warc is corrupt"):
        warc.read_warc(spark, str(tmp_path)).collect()
    assert rows_of(
        warc.read_warc(spark, str(tmp_path), skip_corrupt=True), "payload"
    ) == [(b"whole",)]


def test_filtered_out_payload_is_not_decompressed():
    corrupt_record = bytearray(
        warc_records.gzip_record({"WARC-Type": "request"}, os.urandom(50_000), level=1)
    )
    corrupt_record[20_000:] = bytes(len(corrupt_record) - 20_000)
    archive = bytes(corrupt_record) + warc_records.gzip_record(
        {"WARC-Type": "response"}, b"wanted", level=1
    )

    def read_blocks(warc_type: str) -> list[bytes]:
        return [
            block
            for _, block in warc_records.read_records(
                io.BytesIO(archive),
                lambda headers: headers["warc-type"] == warc_type,
                True,
            )
        ]

    assert read_blocks("response") == [b"wanted"]
    with pytest.raises(warc_records.CORRUPTION_ERRORS):
        read_blocks("request")


@pytest.mark.parametrize(
    ("condition", "lengths"),
    [
        (api.EqualTo(("host",), "a"), [1]),
        (api.Not(api.EqualTo(("host",), "a")), [2]),
        (api.Not(api.EqualNullSafe(("host",), "a")), [2, 10]),
        (api.Not(api.In(("host",), ("a", None))), []),
        (api.IsNull(("host",)), [10]),
        (api.StringStartsWith(("host",), "b"), [2]),
        (api.GreaterThanOrEqual(("content_length",), 2), [2, 10]),
    ],
)
def test_filter_pushdown_follows_sql_semantics(tmp_path, condition, lengths):
    records = [
        make_warc_record("resource", b"x" * n, extra_headers)
        for n, extra_headers in ((1, "Host: a\r\n"), (2, "Host: bc\r\n"), (10, ""))
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    schema = StructType().add("host", StringType()).add("content_length", LongType())
    reader = WarcReader(schema, {"path": str(tmp_path), "push_filters": "true"})
    payload_filter = api.IsNotNull(("payload",))
    assert reader.pushFilters([condition, payload_filter]) == [payload_filter]
    assert [
        n
        for batch in reader.read(*reader.partitions())
        for n in batch["content_length"].to_pylist()
    ] == lengths


def test_files_are_packed_into_balanced_partitions(tmp_path):
    for index, size in enumerate([90, 50, 40, 30, 30, 30]):
        (tmp_path / f"{index}.warc").write_bytes(bytes(size))
    partitions = WarcReader(
        StructType(), {"path": str(tmp_path), "partition_bytes": "100"}
    ).partitions()
    assert sorted(
        sum(map(os.path.getsize, partition.value)) for partition in partitions
    ) == [80, 90, 100]
