"""Read and write web archives (WARC 1.1) with one gzip member per record.

Each task streams an archive and decompresses it incrementally, so it holds one record at a time
regardless of file size. Records are framed by ``Content-Length`` and verified against their
digests. Corruption affects only the member that contains it and is reported as a row.
"""

import base64
import gzip
import hashlib
import io
import string
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import spread, text_or_empty
from tallyhouse.llm.files import create_file, open_file
from tallyhouse.operators.skew import lookup_join
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import create_folder, list_names
from tallyhouse.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)

# Constants defined by the gzip and WARC formats.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_BYTES = 2**15
_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22


class CorruptRecordError(ValueError):
    """Raised when a gzip member does not contain exactly one complete, correctly framed record."""


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``*.warc.gz`` files in a folder into one ``RECORD_SCHEMA`` row per record.

    ``offset`` is the byte offset of the record's gzip member, and ``headers`` has lowercase keys.
    ``payload`` is the record's block without any HTTP headers. ``payload_digest`` is the declared
    digest in hexadecimal; for a revisit, it is the digest of the original payload. ``problem`` is
    null unless the record is corrupt or fails digest verification.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as source:
                yield from _batch_records(
                    {"archive": path, **record} for record in read_records(source)
                )

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    paths = files.select("path").repartition(get_shuffle_partitions(spark))
    return paths.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    capture_time: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` rows to a new folder, one WARC file per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. Duplicate rows produce duplicate
    records. A null ``html`` becomes an empty payload, a null ``url`` becomes ``about:blank``, and a
    null id is omitted from the record. ``capture_time`` defaults to the current time.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    output_dir = create_folder(spark, folder)
    warc_date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.slice(start, 256).to_pylist()
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        if first_row := next(rows, None):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():05}.warc.gz"
            with create_file(path) as output:
                for page in chain([first_row], rows):
                    output.write(
                        gzip.compress(
                            _serialize_page_record(page, warc_date), 4, mtime=0
                        )
                    )
            yield pa.record_batch({"path": [path]})

    revisits = materialize(
        _find_revisits(_with_record_ids(pages), min_revisit_bytes), "revisits"
    )
    records = _with_record_ids(spread(pages)).join(revisits, "record_id", "left")
    materialize(
        records.drop("content").mapInArrow(write_partition, "path string"), "archives"
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index the pages in records written by :func:`write_warc`, resolving revisits to responses.

    Returns ``page_id``, the full payload's ``payload_bytes`` and ``payload_digest``,
    ``record_type``, ``refers_to`` (a revisit's original page), and ``url``. Fails if a record has
    a non-null ``problem``, or if a revisit has no response with a matching digest.
    """
    headers = col("headers")
    problem = col("problem")
    error_message = format_string("%s at byte %d: %s", "archive", "offset", "problem")
    pages = materialize(
        records.where(
            when(problem.isNull(), True).otherwise(raise_error(error_message))
        ).select(
            headers["page-id"].cast("bigint").alias("page_id"),
            coalesce(headers["warc-refers-to"], "record_id").alias("response"),
            F.length("payload").cast("bigint").alias("stored_bytes"),
            *["record_id", "record_type", "payload_digest", "url"],
        ),
        "records",
    )
    responses = (
        pages.where(col("record_type") == "response")
        .groupBy("response", "payload_digest")
        .agg(
            F.max("page_id").alias("original"),
            F.max("stored_bytes").alias("payload_bytes"),
        )
    )
    orphan_error = raise_error(concat(lit("No response for the revisit "), "record_id"))
    resolved = lookup_join(
        pages, responses, ["response", "payload_digest"], "left", ["record_id"]
    )
    return resolved.select(
        "page_id",
        coalesce("payload_bytes", orphan_error).alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original")).alias("refers_to"),
        "url",
    )


def read_records(source: BinaryIO) -> Iterator[dict]:
    """Yield the fields of each record in a stream of gzip members."""
    reader = _GzipMemberReader(source)
    while reader.begin():
        record = {"offset": reader.offset}
        try:
            record |= _parse_record(
                *_read_raw_record(io.BufferedReader(_GzipMemberFile(reader)))
            )
        except (CorruptRecordError, zlib.error) as exc:
            record["problem"] = str(exc)
            reader.abandon()
        yield record


class _GzipMemberReader:
    """Decompresses the gzip members of a stream sequentially."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._input = b""
        self._n_read = 0
        self._inflater = None

    @property
    def offset(self) -> int:
        """The position of the next compressed byte."""
        return self._n_read - len(self._input)

    def begin(self) -> bool:
        """Start reading the next member. Return False at the end of the stream."""
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        return bool(self._input) or self._fill()

    def inflate(self, max_bytes: int) -> bytes:
        """Return up to ``max_bytes`` decompressed bytes, or empty bytes at the end of the member."""
        while not self._inflater.eof:
            data = self._inflater.decompress(self._input, max_bytes)
            finished = self._inflater.eof
            self._input = (
                self._inflater.unused_data
                if finished
                else self._inflater.unconsumed_tail
            )
            if data:
                return data
            if not finished and not self._fill():
                raise CorruptRecordError("the archive ends inside a record")
        return b""

    def abandon(self) -> None:
        """Skip the rest of the member. If decompression fails, scan to the next gzip header."""
        try:
            while self.inflate(_CHUNK_BYTES):
                pass
        except (CorruptRecordError, zlib.error):
            self._input = self._input[1:]
            while _GZIP_MAGIC not in self._input:
                self._input = self._input[-len(_GZIP_MAGIC) :]
                if not self._fill():
                    self._input = b""
                    return
            self._input = self._input[self._input.index(_GZIP_MAGIC) :]

    def _fill(self) -> bool:
        chunk = self._source.read(_CHUNK_BYTES)
        self._input += chunk
        self._n_read += len(chunk)
        return bool(chunk)


class _GzipMemberFile(io.RawIOBase):
    """A file-like view of the current gzip member."""

    def __init__(self, reader: _GzipMemberReader):
        self._members = reader

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = self._members.inflate(len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _read_raw_record(member: BinaryIO) -> tuple[dict[str, str], bytes]:
    """Return the headers and content block of the single record in a gzip member."""
    if member.readline(16).rstrip() not in (b"WARC/1.0", b"WARC/1.1"):
        raise CorruptRecordError("not a WARC record")
    headers, name = {}, ""
    while (
        line := member.readline(_MAX_HEADER_BYTES)
        .decode(errors="replace")
        .rstrip("\r\n")
    ):
        if name and line[0] in " \t":
            headers[name] += f" {line.strip()}"
        else:
            field, _, value = line.partition(":")
            headers[name := field.strip().lower()] = value.strip()

    declared_length = headers.get("content-length", "")
    if not declared_length.isdecimal() or len(declared_length) > 18:
        raise CorruptRecordError("no valid Content-Length")
    block, length = bytearray(), int(declared_length)
    while chunk := member.read(min(length - len(block), _BATCH_BYTES)):
        block += chunk
    if len(block) < length or member.read(len(_BLANK_LINE) + 1) != _BLANK_LINE:
        raise CorruptRecordError("the member does not end where Content-Length says")
    return headers, bytes(block)


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }
    has_full_payload = (
        record["record_type"] != "revisit" and "warc-truncated" not in headers
    )
    try:
        _verify_digest(headers.get("warc-block-digest"), block)
        declared_digest = headers.get("warc-payload-digest")
        record["payload_digest"] = _verify_digest(
            declared_digest, payload if has_full_payload else None
        )
    except ValueError as exc:
        record["problem"] = f"bad digest: {exc}"
    return record


def _verify_digest(declared_digest: str | None, content: bytes | None) -> str | None:
    """Verify an ``algorithm:value`` digest against ``content``, if given, and return it as hex."""
    if declared_digest is None:
        return None
    algorithm, _, value = declared_digest.partition(":")
    actual = hashlib.new(algorithm.lower().replace("-", ""), content or b"").digest()
    value = value.rstrip("=")
    if len(value) == 2 * len(actual):
        expected = bytes.fromhex(value)
    else:
        expected = base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
    if content is not None and actual != expected:
        raise ValueError(f"the content does not match {declared_digest}")
    return expected.hex()


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.get("payload", b"")) + 1024
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, RECORD_SCHEMA)


def _with_record_ids(pages: DataFrame) -> DataFrame:
    """Add content hashes and record ids. Uses SHA-256 because SHA-1 collisions can be crafted."""
    payload = text_or_empty("html").cast("binary")
    content_hash = sha2(payload, 256)
    return pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(content_hash).alias("content"),
        _name_based_uuid(concat_ws(" ", content_hash, "page_id")).alias("record_id"),
    )


def _name_based_uuid(name: Column) -> Column:
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(sha2(name, 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each revisit's ``record_id`` and the id of its response record (``refers_to``)."""
    large_pages = pages.where(F.length("payload") >= min_bytes).select(
        "content", "page_id", "record_id"
    )
    large_pages = materialize(large_pages, "payload-digests")
    responses = (
        large_pages.groupBy("content")
        .agg(F.max(struct("page_id", "record_id")).alias("last"), count("*").alias("n"))
        .where("n > 1")
        .select("content", col("last.record_id").alias("refers_to"))
    )
    return (
        lookup_join(large_pages, responses, ["content"], row_id=["record_id"])
        .where(col("record_id") != col("refers_to"))
        .select("record_id", "refers_to")
        .distinct()
    )


def _serialize_page_record(page: dict, warc_date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": page["refers_to"],
        "WARC-Block-Digest": _labelled_digest(block),
        "WARC-Payload-Digest": _labelled_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _serialize_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _serialize_headers(first_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _labelled_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"
