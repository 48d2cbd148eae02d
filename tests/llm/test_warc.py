"""Tests for reading and writing WARC archives. The pages and file corruption are synthetic."""

import gzip
import random
from base64 import b32encode
from hashlib import sha1

import pyarrow as pa
import pytest

from closebell.llm import queries, warc
from closebell.llm.queries_sql import ARCHIVED_RECORDS
from closebell.llm.warc import read_warc, write_warc
from closebell.llm.warc_records import (
    GZIP_MAGIC,
    WarcReader,
    CorruptArchiveError,
    compress_record,
)
from tests.llm.samples import prose, table
from tests.support import collect_sorted_rows, sort_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def member(block: bytes) -> bytes:
    """Build a gzip member at compression level 0, so the block appears verbatim in the file."""
    return compress_record({"WARC-Type": "resource"}, block, level=0)


def read_blocks_by_split(
    content: bytes, split_bytes: int, skip_damaged: bool = False
) -> list[bytes]:
    ranges = [
        (start, start + split_bytes) for start in range(0, len(content), split_bytes)
    ]
    reader = WarcReader(pa.BufferReader(content))
    return [
        record.block
        for bounds in ranges
        for record in reader.records_from(*bounds, skip_damaged)
    ]


@pytest.mark.parametrize("split", [1, 2, 97, 8192, 70_000, 10**7])
def test_each_record_is_read_by_exactly_one_split_regardless_of_payload(split):
    random_bytes = random.Random(0).randbytes
    nested_archive = b"".join(member(random_bytes(5000)) for _ in range(30))
    blocks = [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"not a record"),
        member(b"nested"),
        nested_archive,
        random_bytes(9),
        member(b"last"),
    ]
    assert read_blocks_by_split(b"".join(map(member, blocks)), split) == blocks


@pytest.mark.parametrize("split", [1000, 50_000, 10**7])
def test_corruption_raises_or_skips_only_affected_records(split):
    blocks = [random.Random(seed).randbytes(3000) for seed in range(80)]
    content = bytearray(b"".join(map(member, blocks)))
    content[len(content) // 2 + 500] ^= 0xFF
    with pytest.raises(CorruptArchiveError, match=f"byte {len(content) // 2}"):
        read_blocks_by_split(bytes(content), split)
    assert (
        read_blocks_by_split(bytes(content[:-9]), split, skip_damaged=True)
        == blocks[:40] + blocks[41:-1]
    )


def test_edge_case_pages_round_trip(spark, as_if_large, tmp_path):
    cases = [
        (7, "http://a.example/7", "<p>é\r\n\r\nWARC/1.1\r\n", None),
        (7, "http://a.example/7", "<p>é\r\n\r\nWARC/1.1\r\n", 7),
        (None, "http://a.example/", "<p>é\r\n\r\nWARC/1.1\r\n", 7),
        (-(2**63), None, None, None),
        (2, "http://a.example/a b\r\nWARC-Type: x", "", -(2**63)),
        (3, "http://a.example/é", prose(1, 300_000), None),
        *(
            (page_id, "http://b.example/", "a copy", 100 if page_id > 100 else None)
            for page_id in range(100, 400)
        ),
    ]
    output_dir = str(tmp_path / "an archive, 100% new")
    archives = write_warc(table(spark, PAGE_SCHEMA, cases), output_dir).collect()
    expected = [
        (
            page_id,
            len(payload),
            b32encode(sha1(payload).digest()).decode(),
            refers_to,
            None if refers_to else payload,
        )
        for page_id, _, html, refers_to in cases
        for payload in [(html or "").encode()]
    ]
    records_df = read_warc(spark, output_dir, split_bytes=20_000)
    assert collect_sorted_rows(
        records_df, "page_id", "payload_bytes", "payload_digest", "refers_to", "payload"
    ) == sort_rows(expected)
    assert {"about:blank", "http://a.example/a%20b%0D%0AWARC-Type:%20x"} < {
        url for (url,) in collect_sorted_rows(records_df, "url")
    }

    decompressed = b"".join(
        gzip.open(archive.path.removeprefix("file:")).read() for archive in archives
    )
    original_record_id = records_df.filter("page_id = 100").first().record_id
    assert (
        decompressed.count(f"\r\nWARC-Refers-To: {original_record_id}\r\n".encode())
        == 299
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, PAGE_SCHEMA, cases), output_dir)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = table(
        spark,
        PAGE_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_warc(pages, str(tmp_path / "archives"), min_revisit_bytes=3)
    record_types = collect_sorted_rows(
        read_warc(spark, str(tmp_path / "archives")), "page_id", "record_type"
    )
    assert record_types == [
        (1, "response"),
        (2, "response"),
        (3, "response"),
        (4, "revisit"),
    ]


def test_duplicate_rows_share_one_response_and_get_unique_record_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warc, "REPEATS_PER_RUN", 4)
    pages = (
        9 * [(1, "u", "long")]
        + 3 * [(2, "u", "long")]
        + 2 * [(None, None, "other")]
        + 2 * [(3, "u", "ab")]
    )
    archives = write_warc(
        table(spark, PAGE_SCHEMA, pages),
        str(tmp_path / "archives"),
        min_revisit_bytes=3,
    ).collect()
    records = read_warc(spark, str(tmp_path / "archives")).collect()
    responses = [record for record in records if record.record_type == "response"]
    assert len({record.record_id for record in records}) == len(records) == len(pages)
    assert sorted(record.payload for record in responses) == [
        b"ab",
        b"ab",
        b"long",
        b"other",
    ]
    decompressed = b"".join(
        gzip.open(archive.path.removeprefix("file:")).read() for archive in archives
    )
    revisit_counts = {
        record.page_id: decompressed.count(
            f"WARC-Refers-To: {record.record_id}".encode()
        )
        for record in responses
    }
    assert revisit_counts == {1: 11, None: 1, 3: 0}


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path / "archives")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "archives")).collect() == []


def test_sample_matches_reference_sql(spark, sample, sample_sql):
    assert collect_sorted_rows(queries.archive_pages(spark, sample)) == sort_rows(
        sample_sql(ARCHIVED_RECORDS)
    )


def test_reads_third_party_warc_and_http_variants_without_data_loss(spark, tmp_path):
    # The responses and their IDs are synthetic.
    responses = [
        (
            "<http://a.example/>",
            1 << 63,
            b"HTTP/1.0 200 OK\nServer: old\n\nfirst\r\n\r\nsecond",
        ),
        ("http://b.example/<b>", -(1 << 63), b"HTTP/1.1 200 OK\r\n\r\n\n\nbody"),
        ("http://c.example/", "none", b"HTTP/1.1 204 No Content\r\n"),
    ]
    common_headers = {"WARC-Type": "response", "Content-Type": "application/http"}
    members = [
        compress_record(
            common_headers | {"WARC-Target-URI": uri, "Page-ID": page_id}, block, 1
        )
        for uri, page_id, block in responses
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [(row.url, row.page_id, row.payload) for row in records] == [
        ("http://a.example/", None, b"first\r\n\r\nsecond"),
        ("http://b.example/<b>", -(1 << 63), b"\n\nbody"),
        ("http://c.example/", None, b""),
    ]
