"""CLI tests for running queries and normalising archives."""

import gzip

from review_trust.llm.__main__ import parse_arguments, run
from review_trust.llm.warc_format import build_page_record
from tests.support.compare import assert_rows


def test_writes_query_result_as_parquet(spark, odd_corpus_dir, tmp_path):
    run(
        spark,
        parse_arguments(["benchmark_contamination", odd_corpus_dir, f"{tmp_path}/out"]),
    )
    assert spark.read.parquet(f"{tmp_path}/out").filter("contaminated").count() == 4


def test_normalises_archives_and_writes_report(spark, tmp_path):
    # The page is synthetic test data.
    record = build_page_record(
        "<urn:page:1>", "http://a.example/", "2020-01-01T00:00:00Z", b"<p>", None
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "crawl.warc.gz").write_bytes(gzip.compress(record * 3))
    run(
        spark,
        parse_arguments(["normalise_archives", f"{tmp_path}/in", f"{tmp_path}/out"]),
    )
    report = spark.read.parquet(f"{tmp_path}/out/report")
    assert_rows(report.select("n_records", "damage"), [(3, None)])
