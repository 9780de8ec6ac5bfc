import gzip
import hashlib
import io
import tracemalloc

import duckdb
import pytest

from featurekit.llm import warc
from featurekit.llm.__main__ import main
from featurekit.llm.queries_sql import ARCHIVED_PAGES
from featurekit.sources.literals import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    get_texts_by_id,
    create_documents_df,
    generate_text,
)


def expected_records(pages):
    payloads = {page_id: html.encode() for page_id, html in pages.items()}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in payloads.items():
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        type_and_reference = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha1(
            payload
        ).hexdigest(), *type_and_reference


def make_warc_record(payload, extra_headers=b""):
    """Build a synthetic WARC record that mimics the output of a third-party tool."""
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
        + extra_headers
    )
    return header + b"content-length: %d\r\n\r\n" % len(payload) + payload + b"\r\n\r\n"


def test_sample_round_trip_matches_reference_sql(spark, sample_dir, tmp_path):
    main(["archive", sample_dir, str(tmp_path)])
    assert list(tmp_path.glob("archives/*.warc.gz"))
    expected = duckdb.read_parquet(f"{sample_dir}/pages.parquet").query(
        "pages", ARCHIVED_PAGES
    )
    actual_df = spark.read.parquet(f"{tmp_path}/result.parquet")
    assert_rows_equal(actual_df.select(expected.columns), expected.fetchall())


def test_round_trip_preserves_edge_case_pages_and_revisits(
    spark, cluster_plans, tmp_path
):
    rows = [*EDGE_CASE_ROWS, (20, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n")]
    rows += [
        (100 + n, ["é" * 500, "y" * 999, generate_text(1, 400)][n % 3])
        for n in range(30)
    ]
    pages_df = create_documents_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    pages_df = pages_df.selectExpr(
        "*", "if(page_id % 2 = 0, 'http://ä.example/a b\\r\\nX: 1', NULL) url"
    )
    archive_dir = str(tmp_path / "with space")
    archives = warc.write_archives(pages_df, archive_dir, archive_bytes=2000).collect()
    assert (
        sum(row.records for row in archives) == len(get_texts_by_id(rows))
        and len(archives) > 8
    )

    chunks_df = warc.read_chunks(spark, archive_dir, 4000)
    expected = list(expected_records(get_texts_by_id(rows)))
    assert_rows_equal(
        [row[:5] for row in warc.describe_pages(chunks_df).collect()], expected
    )
    payloads = {}
    for row in (
        chunks_df.where("record_type = 'response'").orderBy("chunk_no").collect()
    ):
        partial_payload = payloads[row.page_id] = (
            payloads.get(row.page_id, b"") + row.chunk
        )
        assert (
            len(partial_payload)
            == 4000 * row.chunk_no + len(row.chunk)
            == row.bytes_so_far
        )
        assert row.digest_so_far == hashlib.sha1(partial_payload).hexdigest()
    response_ids = [page_id for page_id, *_, refers_to in expected if refers_to is None]
    assert payloads == {
        page_id: get_texts_by_id(rows)[page_id].encode() for page_id in response_ids
    }
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, archive_dir)


def test_empty_input_produces_no_records(spark, tmp_path):
    pages_df = create_literal_df(spark, [], "page_id long, url string, html string")
    assert warc.write_archives(pages_df, str(tmp_path)).collect() == []
    assert warc.describe_pages(warc.read_chunks(spark, str(tmp_path))).collect() == []


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        make_warc_record(b"abcde") + make_warc_record(b"")
    )
    chunks_df = warc.read_chunks(spark, str(tmp_path), 3).select(
        "record_id", "chunk", "is_last"
    )
    expected_chunks = [(b"abc", False), (b"de", True), (b"", True)]
    assert chunks_df.collect() == [("<urn:x:1>", *chunk) for chunk in expected_chunks]


def test_streams_large_record_with_bounded_memory():
    archive = gzip.compress(make_warc_record(bytes(64 << 20)), 1)
    tracemalloc.start()
    sizes = [
        row[-3]
        for row in warc.stream_chunks(gzip.open(io.BytesIO(archive)), "a", 1 << 16)
    ]
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes[-1] == 64 << 20 and peak_memory < 2 << 20


# These archives are intentionally corrupt.
@pytest.mark.parametrize(
    ("archive", "complaint"),
    [
        (make_warc_record(b"abcdefgh")[:-8], "cut short"),
        (make_warc_record(b"abc", b"WARC-Block-Digest: sha1:AAAA\r\n"), "digest"),
        (b"WARC/1.1\r\n\r\n", "no length"),
        (b"<html>", "expected a WARC record"),
    ],
)
def test_corrupt_archive_raises_value_error(archive, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(warc.stream_chunks(io.BytesIO(archive), "a", 4))
