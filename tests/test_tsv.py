"""Tests for the review TSV reader against a reference parser. Malformed lines are synthetic."""

import itertools
from collections import Counter

import pytest

from review_trust.plans.file_audit import QUARANTINE_TABLE, audit_and_quarantine
from review_trust.sources import text_files, tsv
from review_trust.sources.stores import FolderStore
from tests.support.compare import assert_rows
from tests.support.tables import tsv_line, write_tsv

SHORT_LINES = [
    "".join(line)
    for size in range(7)
    for line in itertools.product('"\ta', repeat=size)
]
EDGE_CASE_LINES = [
    tsv.HEADER,
    "  \t ",
    ' padded \t \\"escaped\\" \t\\N',
    "#not a comment",
    "carriage\rreturn\r",
    "\r",
    "\0",
    "\ufeffmarked",
    tsv_line(review_body="é👍" * 20_000),
    tsv_line(review_headline='"tab\tinside"'),
    tsv_line(review_headline='"never closed'),
    tsv_line() + "\t",
    tsv_line() + '\textra\t"open',
    tsv_line(),
    tsv_line(),
]
REORDERED_HEADER = "\t".join(reversed(tsv.HEADER.split("\t")))


def reference_split(line: str) -> tuple[list[str], bool]:
    """Return the line's fields and whether the last field has an unterminated quote."""
    fields = []
    while True:
        if line.startswith('"'):
            quoted_value, closing_quote, remainder = line[1:].partition('"')
            if not remainder:
                return [*fields, quoted_value], not closing_quote
            if remainder.startswith("\t"):
                fields = [*fields, quoted_value]
                line = remainder[1:]
                continue
        field, tab, line = line.partition("\t")
        fields.append(field)
        if not tab:
            return fields, False


def plain_class(line: str) -> str:
    fields, has_open_quote = reference_split(line)
    if not line.strip(" \t"):
        return "blank"
    return (
        "open_quote"
        if has_open_quote
        else "short" if len(fields) < 15 else "long" if len(fields) > 15 else "good"
    )


def reference_rows(file_name: str, lines: list[str]) -> list[tuple]:
    padded = (
        reference_split(line)[0] + [""] * 15
        for line in lines
        if plain_class(line) != "blank"
    )
    return [(file_name, *(field or None for field in fields[:15])) for fields in padded]


def test_quote_handling_matches_reference_parser(spark, tmp_path):
    write_tsv(tmp_path / "a.tsv", SHORT_LINES + EDGE_CASE_LINES)
    assert_rows(
        tsv.read_review_folder(spark, str(tmp_path)),
        reference_rows("a.tsv", SHORT_LINES + EDGE_CASE_LINES),
    )


def test_invalid_utf8_decodes_to_replacement_character(spark, tmp_path):
    (tmp_path / "a.tsv").write_bytes(tsv.HEADER.encode() + b"\ncaf\xe9\n")
    df = tsv.read_review_folder(spark, str(tmp_path))
    assert df.toArrow()["marketplace"].to_pylist() == ["caf\N{REPLACEMENT CHARACTER}"]


def test_quoting_can_be_disabled(spark, tmp_path):
    write_tsv(tmp_path / "a.tsv", [tsv_line(review_headline='"never closed')])
    row = tsv.read_review_folder(spark, str(tmp_path), quoting=False).first()
    assert (row.review_headline, row.review_body) == ('"never closed', "good")


def test_skips_only_first_line_of_multi_split_file(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.openCostInBytes", 0)
    lines = [tsv.HEADER, tsv_line()] * 40
    write_tsv(tmp_path / "large.tsv", lines)
    write_tsv(tmp_path / "small.tsv", lines[:1])
    write_tsv(tmp_path / "refused.tsv", lines, REORDERED_HEADER)
    df = tsv.read_review_folder(spark, str(tmp_path))
    assert df.rdd.getNumPartitions() > 5
    assert_rows(
        df, reference_rows("large.tsv", lines) + reference_rows("small.tsv", lines[:1])
    )


def test_preserves_special_characters_in_file_names(spark, tmp_path):
    names = ["a b (c).tsv", "[1]{x,y}*?.tsv", "50%+%20é#.tsv", "back\\slash.tsv"]
    for name in names:
        write_tsv(tmp_path / name, [tsv_line()])
    assert_rows(
        tsv.read_review_folder(spark, str(tmp_path)).select("file_name"), zip(names)
    )


@pytest.fixture
def mixed_folder(tmp_path):
    landing_dir = tmp_path / "landing"
    write_tsv(landing_dir / "good é.tsv", SHORT_LINES + EDGE_CASE_LINES)
    write_tsv(landing_dir / "header only.tsv", [])
    write_tsv(
        landing_dir / "reordered.tsv", [tsv.HEADER, ""] * 2 + ["x"], REORDERED_HEADER
    )
    write_tsv(landing_dir / "longer.tsv", [tsv_line()], tsv.HEADER + "\textra")
    write_tsv(landing_dir / "empty.tsv", [], "")
    write_tsv(landing_dir / "partial.tsv.tmp", [tsv_line()])
    return str(landing_dir)


def test_rejects_and_logs_files_with_mismatched_header(spark, mixed_folder, caplog):
    loaded_df = (
        tsv.read_review_folder(spark, mixed_folder).select("file_name").distinct()
    )
    assert_rows(loaded_df, [("good é.tsv",)])
    logged_files = {record.args[0].rpartition("/")[2] for record in caplog.records}
    assert logged_files == {"reordered.tsv", "longer.tsv", "empty.tsv"}


def test_full_header_scan_matches_prefix_check(spark, mixed_folder):
    uris = text_files.list_files(spark, mixed_folder)
    prefix_results = {
        uri: text_files._starts_with_header(uri, tsv.HEADER) for uri in uris
    }
    assert text_files._scan_for_header(spark, uris, tsv.HEADER) == prefix_results
    assert text_files._starts_with_header("unknown://store/a.tsv", tsv.HEADER) is None


def test_audit_classifies_and_quarantines_lines(spark, mixed_folder, tmp_path):
    store = FolderStore(spark, str(tmp_path / "out"))
    lines = SHORT_LINES + EDGE_CASE_LINES
    class_counts = Counter(map(plain_class, lines))
    null_counts = [None] * 5
    expected = [
        (
            "good é.tsv",
            "accepted",
            len(lines),
            *(class_counts[name] for name in tsv.LINE_CLASSES),
        ),
        ("header only.tsv", "accepted", 0, 0, 0, 0, 0, 0),
        ("reordered.tsv", "bad_header", 5, *null_counts),
        ("longer.tsv", "bad_header", 1, *null_counts),
        ("empty.tsv", "bad_header", 0, *null_counts),
        ("partial.tsv.tmp", "ignored", 1, *null_counts),
    ]
    assert_rows(audit_and_quarantine(spark, mixed_folder, store), expected)
    malformed = [line for line in lines if plain_class(line) not in ("blank", "good")]
    assert_rows(
        store.read(QUARANTINE_TABLE),
        [("good é.tsv", line, plain_class(line)) for line in malformed],
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert_rows(tsv.read_review_folder(spark, str(tmp_path)), [])
    assert_rows(tsv.audit_folder(spark, str(tmp_path)).files, [])


EDGE_CASE_FILE_NAMES = ["_b.tsv", ".c.tsv", "export 10:30 +5%.tsv"]


def test_reports_files_hidden_from_spark(spark, tmp_path, caplog):
    for name in ["a.tsv", *EDGE_CASE_FILE_NAMES, "old.tsv.gz", "_SUCCESS"]:
        write_tsv(tmp_path / name, [tsv_line()] * 2)
    assert tsv.read_review_folder(spark, str(tmp_path)).count() == 2
    assert all(name in caplog.text for name in EDGE_CASE_FILE_NAMES)
    statuses = {"a.tsv": "accepted", "old.tsv.gz": "ignored", "_SUCCESS": "ignored"}
    statuses |= dict.fromkeys(EDGE_CASE_FILE_NAMES, "hidden")
    expected = [(name, status, 2) for name, status in statuses.items()]
    audit_df = tsv.audit_folder(spark, str(tmp_path)).files
    assert_rows(audit_df.select("file_name", "file_status", "line_count"), expected)


def test_reads_escaped_files_and_restores_original_names(spark, tmp_path):
    names = ["a.tsv", *EDGE_CASE_FILE_NAMES, f"{text_files.ESCAPE_PREFIX}%41.tsv"]
    for name in names:
        write_tsv(tmp_path / text_files.landing_name(name), [tsv_line()])
    assert_rows(
        tsv.read_review_folder(spark, str(tmp_path)).select("file_name"), zip(names)
    )


def test_lines_are_counted_across_splits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "SPLIT_BYTES", 3)
    contents = {
        "closed": b"h\n\na\nb\n",
        "open": b"h\n\na\nb",
        "header": b"h\n",
        "none": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    counts_df = text_files.count_lines(
        spark, text_files.list_files(spark, str(tmp_path))
    )
    assert_rows(
        counts_df.groupBy("file_name").sum(),
        [("closed", 3), ("open", 3), ("header", 0)],
    )


def test_any_line_end_option_accepts_cr_crlf_and_bom(spark, tmp_path):
    lines, expected = [tsv_line(), "", "short"], []
    formats = [("\r\n", "utf-8"), ("\r", "utf-8-sig"), ("\n", "utf-8-sig")]
    for i, (line_ending, encoding) in enumerate(formats):
        (tmp_path / f"{i}.tsv").write_bytes(
            line_ending.join([tsv.HEADER, *lines]).encode(encoding)
        )
        expected += reference_rows(f"{i}.tsv", lines)
    assert_rows(tsv.read_review_folder(spark, str(tmp_path)), [])
    assert_rows(
        tsv.read_review_folder(spark, str(tmp_path), any_line_end=True), expected
    )
