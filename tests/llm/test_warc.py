import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, when

from tallyhouse.llm import jobs
from tallyhouse.llm.warc import index_pages, read_records, read_warc, write_warc
from tests.llm.support import make_edge_case_rows, documents, read_rows
from tests.support import assert_same_rows, collect_tuples


def make_gzip_member(
    block: bytes, headers: str = "", length: int | str | None = None
) -> bytes:
    """Return a synthetic WARC record as a gzip member."""
    length = len(block) if length is None else length
    record_header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\n{headers}content-length: {length}\r\n\r\n"
    )
    return gzip.compress(record_header.encode() + block + b"\r\n\r\n", mtime=0)


def read(*members: bytes) -> list[dict]:
    return list(read_records(io.BytesIO(b"".join(members))))


def pages(spark, rows):
    url = when(col("doc_id") % 2 == 0, "http://example.com/é x\r\nInjected: 1")
    docs_df = documents(spark, rows).withColumn("url", url)
    return docs_df.withColumnsRenamed({"doc_id": "page_id", "text": "html"})


def brute_force(rows):
    expected = []
    for page_id, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            (i for i, other_html in rows if other_html == html and i is not None),
            default=None,
        )
        type_and_ref = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and canonical_id != page_id
            else ("response", None)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    return expected


def test_records_are_framed_by_content_length_across_chunks():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        random.Random(0).randbytes(300_000),
        b"x" * 9_000_000,
    ]
    members = [make_gzip_member(block) for block in blocks]
    records = read(*members)
    assert [record["payload"] for record in records] == blocks
    assert [record["offset"] for record in records] == [
        sum(map(len, members[:n])) for n in range(4)
    ]


def test_parses_folded_headers_and_sha256_digests():
    digest = hashlib.sha256(b"abc").hexdigest()
    headers = f"Note: one\r\n two\r\nWARC-Payload-Digest: SHA-256:{digest}\r\n"
    [record] = read(make_gzip_member(b"abc", headers))
    assert (record["headers"]["note"], record["payload_digest"]) == ("one two", digest)
    assert "problem" not in record


# Synthetic gzip members, deliberately corrupted for testing.
CORRUPT_MEMBERS = {
    "block digest": make_gzip_member(b"abc", f"WARC-Block-Digest: sha1:{'A' * 32}\r\n"),
    "payload digest": make_gzip_member(
        b"abc", f"WARC-Payload-Digest: md5:{'0' * 32}\r\n"
    ),
    "unknown algorithm": make_gzip_member(b"abc", "WARC-Block-Digest: none:AA\r\n"),
    "too short": make_gzip_member(b"abc", length=10**15),
    "too long": make_gzip_member(b"abc" * 50_000, length=2),
    "no length": make_gzip_member(b"abc", length="many"),
    "not a record": gzip.compress(b"hello", mtime=0),
    "not gzip": b"\x1f\x8bgarbage" * 9000,
    "bad checksum": make_gzip_member(b"abc")[:-8] + bytes(8),
    "bad size": make_gzip_member(b"abc")[:-4] + bytes(4),
}


@pytest.mark.parametrize("damage", CORRUPT_MEMBERS)
def test_corrupt_record_does_not_affect_adjacent_records(damage):
    before, corrupt, after = read(
        make_gzip_member(b"before"), CORRUPT_MEMBERS[damage], make_gzip_member(b"after")
    )
    assert corrupt["problem"]
    assert (before["payload"], after["payload"]) == (b"before", b"after")
    assert "problem" not in before and "problem" not in after


def test_truncated_archive_is_reported():
    member = make_gzip_member(b"some payload")
    for size in range(1, len(member)):
        assert [bool(r.get("problem")) for r in read(member, member[:size])] == [
            False,
            True,
        ]


def test_pages_round_trip(spark, either_scale, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [(n, large_html) for n in [None, 3, 59, *range(60)]] + [
        (70, small_html),
        (71, small_html),
    ]
    rows += make_edge_case_rows()
    output_dir = str(tmp_path / "with space")
    write_warc(pages(spark, rows), output_dir)
    records_df = read_warc(spark, output_dir)
    index_df = index_pages(records_df)
    assert_same_rows(index_df.drop("url"), brute_force(rows))
    payloads_df = records_df.where("record_type = 'response'").select("payload")
    assert set(collect_tuples(payloads_df)) == {
        ((html or "").encode(),) for _, html in rows
    }
    encoded_url = "http://example.com/%C3%A9%20x%0D%0AInjected:%201"
    assert set(collect_tuples(index_df.select("url"))) == {
        (encoded_url,),
        ("about:blank",),
    }
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), output_dir)


def test_index_pages_rejects_corrupt_archives(spark, tmp_path):
    (tmp_path / "bad.warc.gz").write_bytes(CORRUPT_MEMBERS["block digest"])
    with pytest.raises(PySparkException, match="bad digest"):
        index_pages(read_warc(spark, str(tmp_path)))


def test_empty_table(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "new"))
    assert index_pages(read_warc(spark, str(tmp_path / "new"))).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_shop):
    expected = brute_force(read_rows(sample_shop, "pages", "page_id", "html"))
    assert_same_rows(jobs.archived_pages(spark, sample_shop).drop("url"), expected)
