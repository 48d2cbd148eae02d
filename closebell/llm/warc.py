"""Write pages to ``.warc.gz`` files, storing duplicates as revisit records, and read such files in parallel splits."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebell.llm.columns import sanitize_text
from closebell.llm.tasks import (
    SLICE_BYTES,
    Batches,
    slice_batches_by_size,
    create_shared,
    map_batches,
    open_input_file,
)
from closebell.llm.warc_records import (
    WarcReader,
    CorruptArchiveError,
    WarcRecord,
    compress_record,
)
from closebell.operators.skew import join_lookup
from closebell.sources import filesystem
from closebell.sources.scratch import write_scratch_table

SPLIT_BYTES = 32 << 20
COMPRESSION_LEVEL = 3
# Exact duplicates of a row are spread across write tasks in chunks of this size.
REPEATS_PER_RUN = 100_000

RECORD_COLUMNS = (
    "path string, offset long, length long, record_id string, record_type string, url string, page_id long,"
    " refers_to long, payload_bytes long, payload_digest string, payload binary"
)

# The WARC standard's profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})", re.IGNORECASE | re.MULTILINE
)
# Some servers end their header lines with a bare line feed.
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_NOT_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to a new ``folder``, one archive per task; return each one's ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the first page by id (nulls last) and then URL is written as a response, and all others, including
    exact duplicates of that row, as revisits. Record ids are unique, and a page is never split across records. A null
    URL is written as ``about:blank``, and spaces and control characters in URLs are percent-encoded. A retried task
    overwrites its own archive, and ``_archives/_SUCCESS`` marks the folder as complete.
    """
    spark = pages.sparkSession
    folder = filesystem.qualified(spark, folder)
    if filesystem.exists(spark, folder):
        raise FileExistsError(folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        sanitize_text("url").alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", F.unhex(F.sha1("payload")))
    flagged_df = _flag_original_payloads(rows, min_revisit_bytes)

    def write_partition(batches: Batches) -> Batches:
        page_iter = (
            page
            for batch in slice_batches_by_size(batches, "payload")
            for page in batch.to_pylist()
        )
        first_page = next(page_iter, None)
        if first_page is None:
            return
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with create_shared(path) as stream:
            for page in chain([first_page], page_iter):
                stream.write(
                    _serialize_page_record(page, date, f"{path} {record_count}")
                )
                record_count += 1
        yield pa.record_batch({"path": [path], "records": [record_count]})

    manifest_df = map_batches(flagged_df, write_partition, "path string, records long")
    manifest_df.write.parquet(f"{folder}/_archives")
    return spark.read.schema(manifest_df.schema).parquet(f"{folder}/_archives")


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at ``path``, in parallel splits of ``split_bytes``.

    ``offset`` and ``length`` locate a record's gzip member. ``payload`` is the body for HTTP messages and the whole
    block otherwise; ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are computed from it. Revisits have a null
    payload and report the size and digest declared in their headers. ``page_id`` and ``refers_to`` are null in
    archives from other writers. Corrupt data fails the job unless ``skip_damaged`` is set. A folder with no archives
    returns an empty DataFrame.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(path)
        .where("length > 0")
    )
    splits_df = files_df.selectExpr(
        "path", f"explode(sequence(0L, length - 1, {split_bytes})) as start"
    )
    num_splits, total_bytes = files_df.selectExpr(
        f"sum(ceil(length / {split_bytes}))", "sum(length)"
    ).first()
    num_partitions = min(
        num_splits or 1,
        max(
            2 * spark.sparkContext.defaultParallelism, (total_bytes or 0) // SPLIT_BYTES
        ),
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_COLUMNS))

    def read_splits(batches: Batches) -> Batches:
        for split in (split for batch in batches for split in batch.to_pylist()):
            with open_input_file(split["path"]) as file:
                records = WarcReader(file).records_from(
                    split["start"], split["start"] + split_bytes, skip_damaged
                )
                try:
                    for chunk in _batch_records(records):
                        yield pa.RecordBatch.from_pylist(
                            [_record_to_row(split["path"], record) for record in chunk],
                            schema,
                        )
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{split['path']}: {error}") from None

    return map_batches(
        splits_df.repartition(num_partitions), read_splits, RECORD_COLUMNS
    )


def _flag_original_payloads(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``first_id`` and ``first_url`` for duplicated payloads, and flag one row per payload as ``is_original``."""
    originals_df = write_scratch_table(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "page_id", "url")
        .count()
        .groupBy("sha1")
        .agg(
            F.expr("min(struct(page_id is null, page_id, url, count)) as first"),
            F.sum("count").alias("copies"),
        )
        .where("copies > 1")
        .selectExpr(
            "sha1",
            "first.page_id as first_id",
            "first.url as first_url",
            "first.count as repeats",
        ),
        "originals",
    )
    joined_df = join_lookup(rows, originals_df, ["sha1"], "left", row_id="page_id, url")
    flagged_df = joined_df.selectExpr(
        "*", "page_id <=> first_id and url <=> first_url as is_original"
    )
    num_chunks = (
        originals_df.where("repeats > 1")
        .selectExpr(f"sum(ceil(repeats / {REPEATS_PER_RUN}))")
        .first()[0]
    )
    if not num_chunks:
        return flagged_df
    # Exact duplicates of an original row are indistinguishable, so deduplicate them and re-explode with row numbers.
    is_duplicated = F.expr("is_original and repeats > 1")
    start_expr = f"explode(sequence(0L, repeats - 1, {REPEATS_PER_RUN})) as start"
    number_expr = f"explode(sequence(start, least(start + {REPEATS_PER_RUN}, repeats) - 1)) as number"
    num_partitions = min(
        num_chunks, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    chunks_df = (
        flagged_df.where(is_duplicated)
        .distinct()
        .selectExpr("*", start_expr)
        .repartition(num_partitions, "sha1", "start")
    )
    return flagged_df.where(~is_duplicated).union(
        chunks_df.selectExpr("*", number_expr).selectExpr(
            *joined_df.columns, "number = 0"
        )
    )


def _serialize_page_record(page: dict, date: str, location: str) -> bytes:
    """Serialize a page as a compressed response or revisit record.

    An original's record id omits ``location`` so that its revisits can derive it. All other record ids include it.
    """
    digest = base64.b32encode(page["sha1"]).decode()
    page_key = (page["page_id"], page["url"])
    original_key = (page["first_id"], page["first_url"])
    is_revisit = page["first_url"] is not None and not page["is_original"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            *page_key, digest, date, "" if page["is_original"] else location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(*original_key, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(page["first_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["first_id"],
        }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return compress_record(headers, block, COMPRESSION_LEVEL)


def _record_id(
    page_id: int | None, url: str, digest: str, date: str, location: str = ""
) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date} {location}').urn}>"


def _target_uri(url: str) -> str:
    return _NOT_IN_URI.sub(lambda match: quote(match[0]), url) or "about:blank"


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    http_head = b""
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_head, payload = _HTTP_HEAD_END.split(payload, maxsplit=1)
    if headers["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(http_head)
        payload = None
        size = int(length_match[1]) if length_match else None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "path": path,
        "offset": record.offset,
        "length": record.end - record.offset,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "url": _strip_angle_brackets(headers.get("warc-target-uri")),
        "page_id": _number(headers.get("page-id")),
        "refers_to": _number(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _strip_angle_brackets(uri: str | None) -> str | None:
    """Strip the angle brackets that WARC 1.0 puts around a URI."""
    return uri[1:-1] if uri and uri.startswith("<") and uri.endswith(">") else uri


def _number(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return ``None`` if it is not one."""
    if (
        text
        and re.fullmatch("-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    ):
        return int(text)
    return None


def _batch_records(records: Iterable[WarcRecord]) -> Iterator[list[WarcRecord]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.block) + record.end - record.offset
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
