"""Header validation, loading and line-level auditing for tab-separated review files.

Fields are tab-delimited. A field enclosed in double quotes, with no embedded quotes, is unquoted
and may contain tabs. An unterminated opening quote consumes the rest of the line. All other
quotes are literal. Spark's CSV reader is not used, because it would also interpret backslashes
and doubled quotes, and drop lines of control characters.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import filterfalse
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from review_trust.functions.columns import named
from review_trust.runtime.scratch import spill
from review_trust.schema import REVIEW_COLUMNS
from review_trust.sources.text_files import (
    count_lines,
    file_table,
    files_with_header,
    is_hidden,
    list_files,
    read_lines,
)

SUFFIX = ".tsv"
HEADER = "\t".join(REVIEW_COLUMNS)
LINE_CLASSES = ("blank", "open_quote", "short", "long", "good")

# Matches one field and its leading tab. An opening quote is skipped only if the field is fully
# quoted or unterminated; the group then captures up to the next quote, otherwise the next tab.
_FIELD_PATTERN = r'\t(?:"(?=[^"]*+(?:"\t|"?\z)))?+((?<=")[^"]*+|[^\t]*+)"?'
_HAS_QUOTED_FIELD = r"""(startswith(line, '"') OR contains(line, '\t"'))"""
_UNQUOTED_FIELDS_EXPR = r"split(line, '\t')"
_FIELDS_EXPR = rf"""IF(
    {_HAS_QUOTED_FIELD}, regexp_extract_all('\t' || line, r'{_FIELD_PATTERN}', 1), {_UNQUOTED_FIELDS_EXPR}
)"""
_HAS_OPEN_QUOTE = rf"""{_HAS_QUOTED_FIELD}
    AND element_at(regexp_extract_all('\t' || line, r'{_FIELD_PATTERN}', 0), -1) RLIKE r'\A\t"[^"]*\z'"""
_IS_BLANK = r"(ascii(line) <= ascii(' ') AND line RLIKE r'\A[ \t]*\z')"

_log = logging.getLogger(__name__)


def filter_accepted_files(
    spark: SparkSession, uris: Iterable[str], any_line_end: bool = False
) -> list[str]:
    """Return the `*.tsv` files with the expected header, logging rejected `*.tsv` files.

    With `any_line_end`, CR and CRLF are also line terminators, and a byte-order mark is ignored.
    """
    candidates = filter_readable_files(uris)
    accepted = files_with_header(spark, candidates, HEADER, any_line_end)
    for uri in sorted(set(candidates) - set(accepted)):
        _log.warning(
            "Refused %s: its header is not the expected 15 columns", unquote(uri)
        )
    return accepted


def filter_readable_files(uris: Iterable[str]) -> list[str]:
    """Return the `*.tsv` files visible to Spark's readers, logging those with hidden names."""
    candidates = [uri for uri in uris if uri.endswith(SUFFIX)]
    for uri in filter(is_hidden, candidates):
        _log.warning(
            "Refused %s: Spark hides this name; see `landing_name`", unquote(uri)
        )
    return [uri for uri in candidates if not is_hidden(uri)]


def read_review_folder(
    spark: SparkSession, folder: str, quoting: bool = True, any_line_end: bool = False
) -> DataFrame:
    """Load a folder's `*.tsv` files, skipping and logging those with an unexpected header."""
    uris = filter_accepted_files(spark, list_files(spark, folder), any_line_end)
    return read_review_files(spark, uris, quoting, any_line_end)


def read_review_files(
    spark: SparkSession,
    uris: Sequence[str],
    quoting: bool = True,
    any_line_end: bool = False,
    with_headers: bool = False,
) -> DataFrame:
    """Load accepted files as `file_name` and 15 string columns.

    Blank lines are skipped, empty and missing fields are null, and extra fields are dropped.
    Without `quoting`, every double quote is literal. `with_headers` includes each file's header
    as an additional row, which keeps the whole scan in the JVM.
    """
    fields_expr = _FIELDS_EXPR if quoting else _UNQUOTED_FIELDS_EXPR
    columns = {
        name: f"nullif(get(fields, {i}), '')" for i, name in enumerate(REVIEW_COLUMNS)
    }
    return (
        read_lines(spark, uris, any_line_end)
        .filter(
            f"NOT {_IS_BLANK}" if with_headers else f"NOT is_header AND NOT {_IS_BLANK}"
        )
        # The generator blocks predicate pushdown, so each line is split only once.
        .select("file_name", *named(fields=f"explode(array({fields_expr}))"))
        .select("file_name", *named(**columns))
    )


@dataclass(frozen=True)
class FolderAudit:
    """`files` has a row per file name; `malformed` has the open-quote, short and long lines."""

    files: DataFrame
    malformed: DataFrame


def audit_folder(spark: SparkSession, folder: str) -> FolderAudit:
    """Classify every file in a folder and every line of the accepted files in a single scan.

    A file's status is `ignored` unless its name ends in `.tsv`. Otherwise it is `hidden` (Spark's
    readers skip its name), `bad_header` or `accepted`.
    """
    file_sizes = list_files(spark, folder)
    accepted = filter_accepted_files(spark, file_sizes)
    skipped = {uri: file_sizes[uri] for uri in sorted(file_sizes.keys() - accepted)}
    lines = spill(_classify_lines(spark, accepted))
    counts = lines.groupBy("file_name", "line_class").count()
    counts = counts.unionByName(count_lines(spark, skipped), allowMissingColumns=True)

    def build_status_df(uris: Iterable[str], status: str) -> DataFrame:
        status_expr = f"IF(endswith(file_name, '{SUFFIX}'), '{status}', 'ignored')"
        return file_table(spark, list(uris)).select(
            "file_name", *named(file_status=status_expr)
        )

    statuses = (
        build_status_df(accepted, "accepted")
        .union(build_status_df(filter(is_hidden, skipped), "hidden"))
        .union(build_status_df(filterfalse(is_hidden, skipped), "bad_header"))
        .distinct()
    )
    count_template = (
        "IF(file_status = 'accepted', sum(IF(line_class = '{}', count, 0)), NULL)"
    )
    class_count_exprs = {
        f"{name}_lines": count_template.format(name) for name in LINE_CLASSES
    }
    file_summary = (
        statuses.join(counts, "file_name", "left")
        .groupBy("file_name", "file_status")
        .agg(*named(line_count="coalesce(sum(count), 0)", **class_count_exprs))
    )
    return FolderAudit(file_summary, lines.filter("line_text IS NOT NULL"))


def _classify_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Return `file_name`, `line_class` and, if malformed, `line_text` for each non-header line."""
    line_class = f"""CASE
        WHEN {_IS_BLANK} THEN 'blank'
        WHEN {_HAS_OPEN_QUOTE} THEN 'open_quote'
        ELSE CASE sign(size({_FIELDS_EXPR}) - {len(REVIEW_COLUMNS)})
            WHEN 0 THEN 'good' WHEN 1 THEN 'long' ELSE 'short'
        END
    END"""
    malformed_text = "IF(line_class IN ('blank', 'good'), NULL, line)"
    return (
        read_lines(spark, uris)
        .filter("NOT is_header")
        .select("file_name", "line", *named(line_class=line_class))
        .select("file_name", *named(line_text=malformed_text), "line_class")
    )
