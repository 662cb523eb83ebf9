"""WARC write, normalise and read round-trip tests. Pages and corrupt files are synthetic."""

import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

from review_trust.llm import warc
from tests.llm.corpus import LONG_TEXT, make_df, with_colliding_columns
from tests.support.compare import assert_rows

DUPLICATE_CONTENT = "é" * 50
WARC_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
PAGES = [
    (7, "http://a.example/", DUPLICATE_CONTENT),
    (3, "http://b.example/", DUPLICATE_CONTENT),
    (3, "http://b.example/", DUPLICATE_CONTENT),
    (9, "http://c.example/", DUPLICATE_CONTENT),
    (None, "http://d.example/", DUPLICATE_CONTENT),
    (1, None, None),
    (2, "", ""),
    (4, "http://e.example/é x\r\nWARC-Type: revisit", WARC_LIKE_CONTENT),
    (5, "http://f.example/", "x" * 99),
    (6, "http://f.example/", "x" * 99),
    (8, "http://g.example/", LONG_TEXT * 8),
]


def make_resource_record(record_id: int, content: bytes) -> bytes:
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:%d>\r\nContent-Length: %d"
    return header % (record_id, len(content)) + b"\r\n\r\n" + content + b"\r\n\r\n"


def test_pages_round_trip_with_duplicates_as_revisit_records(
    spark, tmp_path, everything_is_hot
):
    pages = with_colliding_columns(
        make_df(spark, PAGES, "page_id long, url string, html string"), "digest"
    )
    archives = warc.write_archives(
        pages, str(tmp_path / "in"), datetime(2020, 2, 29, tzinfo=UTC)
    )
    output_dir = str(tmp_path / "new folder é")
    assert (
        warc.normalise_archives(archives, output_dir)
        .filter("damage IS NOT NULL")
        .isEmpty()
    )

    escaped_uri = "http://e.example/é%20x%0D%0AWARC-Type:%20revisit"
    uri_overrides = {1: "about:blank", 2: "about:blank", 4: escaped_uri}
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (7, 9)
        expected.append(
            (
                "revisit" if is_revisit else "response",
                f"<urn:page:{page_id or ''}>",
                uri_overrides.get(page_id, url),
                "2020-02-29T00:00:00Z",
                "<urn:page:3>" if is_revisit else None,
                None if is_revisit else payload,
                len(payload),
                f"sha256:{hashlib.sha256(payload).hexdigest()}",
            )
        )
    assert_rows(warc.read_records(warc.read_index(spark, output_dir)), expected)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    records = [
        make_resource_record(n, random.Random(n).randbytes(n * 300)) for n in range(20)
    ]
    uncompressed = b"".join(records)
    layouts = {
        "whole": gzip.compress(uncompressed),
        "cut anywhere": gzip.compress(uncompressed[:1234])
        + gzip.compress(uncompressed[1234:]),
    }
    for name, content in layouts.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "a.warc.gz").write_bytes(content)
    archives = warc.list_archives(spark, str(tmp_path / "in"))
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        results = warc.normalise_archives(
            archives.union(archives), output_dir
        ).collect()

    index = warc.read_index(spark, output_dir)
    entries = index.orderBy("offset").collect()
    assert [result.n_records for result in results] == [20, 20] and len(entries) == 40
    for result in results:
        content = Path(result.archive.removeprefix("file:")).read_bytes()
        byte_ranges = [
            (e.offset, e.offset + e.length)
            for e in entries
            if e.archive == result.archive
        ]
        assert [
            gzip.decompress(content[start:end]) for start, end in byte_ranges
        ] == records
        assert gzip.decompress(content) == uncompressed
    payloads = warc.read_records(index.filter("record_id = '<urn:7>'")).select(
        "payload"
    )
    assert_rows(payloads, [(random.Random(7).randbytes(2100),)] * 2)


def test_reports_corruption_and_recovers_preceding_records(spark, tmp_path):
    valid = make_resource_record(1, b"fine")
    large = make_resource_record(2, random.Random(0).randbytes(500_000))
    files = {
        "empty": (b"", 0, False),
        "not gzip": (valid, 0, True),
        "stream cut off": (gzip.compress(valid + large)[:-1000], 1, True),
        "record cut off": (gzip.compress(valid + large[:200]), 1, True),
        "head cut off": (gzip.compress(valid + large[:20]), 1, True),
        "no length": (gzip.compress(valid + b"WARC/1.1\r\n\r\n"), 1, True),
        "no record": (gzip.compress(valid + b"junk\r\n"), 1, True),
    }
    for name, (content, _, _) in files.items():
        (tmp_path / name).write_bytes(content)
    paths = make_df(
        spark, [(None,), *((str(tmp_path / name),) for name in files)], "path string"
    )
    results = warc.normalise_archives(paths, str(tmp_path / "out"))
    assert_rows(
        results.selectExpr("path", "n_records", "damage IS NOT NULL"),
        [(str(tmp_path / name), *expected) for name, (_, *expected) in files.items()],
    )
    recovered_df = warc.read_records(warc.read_index(spark, str(tmp_path / "out")))
    assert_rows(recovered_df.select("payload"), [(b"fine",)] * 5)
