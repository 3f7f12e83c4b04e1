"""Test WARC round trips, revisit records, chunked payloads and external files using synthetic pages."""

import gzip
import hashlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from meshwatch.llm import queries, queries_sql, warc
from meshwatch.llm.warc_files import MalformedRecordError, read_archive, write_files
from meshwatch.sources.tables import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, group_rows, generate_text, run_sql
from tests.support import append, assert_same_rows, normalize_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
EXTERNAL_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:b>\r\nContent-Type: application/http\r\n"
    b"Content-Length: 22\r\n\r\nHTTP/1.1 200 OK\r\n\r\n\xff\x00\xfe\r\n\r\n"
)


def test_warc_records_match_sql_on_dataset_and_edge_cases(spark, data_dir, tmp_path):
    payloads = pq.read_table(queries.PAGES.path(data_dir))["html"].to_pylist()
    payloads += [
        *EDGE_CASE_TEXTS * 2,
        *["é" * 500] * 300,
        *["x" * 999] * 2,
        *[EXTERNAL_WARC.decode("latin-1") * 2_000] * 2,
    ]
    urls = [None, "http://example.com/a b\r\nContent-Length: 1", "http://example.com/é"]
    rows = [(3 * i - 50, urls[i % 3], html) for i, html in enumerate(payloads)]
    append(queries.PAGES.path(str(tmp_path)), queries.PAGES, rows)
    expected = run_sql(tmp_path, queries_sql.WARC_RECORDS_SQL)
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_large_payloads_are_chunked_with_incremental_digests(spark, tmp_path):
    payloads = {1: generate_text(20_000, 1), 2: "", 3: "x" * 8_192, None: "no id"}
    pages_df = create_small_df(
        spark,
        [(page_id, None, html) for page_id, html in payloads.items()],
        queries.PAGES.schema,
    )
    output_dir = tmp_path / "a folder"
    chunks_df = warc.build_page_chunks(
        pages_df.selectExpr("*", "1 AS payload", "2 AS doc_id"), NOON, chunk_bytes=1_000
    )
    index = warc.write_archives(
        chunks_df.repartition(5), str(output_dir), file_bytes=1
    ).collect()
    for _, filename, offset, length in index:
        record = gzip.decompress(
            (output_dir / filename).read_bytes()[offset : offset + length]
        )
        assert (
            record.startswith(b"WARC/1.1\r\n")
            and b"\r\nWARC-Date: 2025-03-03T12:00:00Z\r\n" in record
        )
    assert len(index) == len(list(output_dir.iterdir())) == 4

    result_df = warc.read_archives(spark, str(output_dir), 4_096).withColumn(
        "page", warc.header("Page-ID").cast("long")
    )
    chunks_by_page = group_rows(result_df.orderBy("chunk_no").collect(), "page")
    assert chunks_by_page.keys() == payloads.keys()
    for page_id, chunks in chunks_by_page.items():
        payload = payloads[page_id].encode()
        assert b"".join(chunk.data for chunk in chunks) == payload
        assert max(len(chunk.data) for chunk in chunks) <= 4_096
        assert [chunk.is_last for chunk in chunks] == [False] * (len(chunks) - 1) + [
            True
        ]
        assert all(
            chunk.payload_digest
            == hashlib.sha1(payload[: chunk.payload_bytes]).hexdigest()
            for chunk in chunks
        )


def test_external_archives_round_trip_unchanged(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(EXTERNAL_WARC)
    chunks_df = warc.read_archives(spark, f"{tmp_path}/in")
    records_df = chunks_df.select(warc.header("WARC-Type"), "data")
    assert normalize_rows(records_df) == [
        ("response", b"\xff\x00\xfe"),
        ("warcinfo", b"hello"),
    ]
    warc.write_archives(chunks_df, f"{tmp_path}/out", in_order=True)
    assert [gzip.decompress(path.read_bytes()) for path in tmp_path.glob("out/*")] == [
        EXTERNAL_WARC
    ]


def test_malformed_records_raise_and_failed_writes_leave_no_archive(tmp_path):
    for content in (EXTERNAL_WARC[:-6], b"no archive"):
        (tmp_path / "broken.warc").write_bytes(content)
        with pytest.raises(MalformedRecordError):
            list(read_archive(f"{tmp_path}/broken.warc", 2))
    (tmp_path / "whole.warc").write_bytes(EXTERNAL_WARC)
    chunks = list(read_archive(f"{tmp_path}/whole.warc", 2))
    for incomplete_chunks in (chunks[:1] + chunks[2:], chunks[:-1]):
        with pytest.raises(MalformedRecordError):
            list(write_files(incomplete_chunks, f"{tmp_path}/part", 10**6, 1))
    assert not list(tmp_path.glob("*.gz"))
    attempts = [
        list(write_files(chunks, f"{tmp_path}/part", 10**6, 1)) for _ in range(2)
    ]
    assert attempts[0] == attempts[1] and len(list(tmp_path.glob("*.gz"))) == 1


@pytest.mark.parametrize("rows", [[], [(1, None, "x" * 1_000)] * 2])
def test_handles_empty_input_and_duplicate_rows(spark, tmp_path, rows):
    append(queries.PAGES.path(str(tmp_path)), queries.PAGES, rows)
    records = queries.archived_pages(spark, str(tmp_path)).collect()
    assert [row.record_type for row in records] == ["response"] * len(rows)
