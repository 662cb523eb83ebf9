"""Data directory fixtures for the corpus queries. All rows are synthetic."""

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_df, generate_text

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
FOOTER = "Subscribe to our newsletter to receive more articles"


def write_corpus(spark, folder, tables: dict[str, list]) -> str:
    for name, schema in SCHEMAS.items():
        make_df(spark, tables.get(name, []), schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Directory of edge-case tables with unique ids and nulls in all other columns."""
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        f"{generate_text(n % 25, 80)}\n {FOOTER}" for n in range(30)
    ]
    documents = [
        (
            n,
            text,
            ["en", "fr", None][n % 3],
            ["a", None][n % 2],
            text and len(text) or None,
        )
        for n, text in enumerate(texts)
    ]
    urls = [
        None,
        "",
        "net/es/",
        "HTTP://A.NET/es/?x",
        "x://www.example.com/en/",
        "x://com#/",
    ]
    tables = {
        "documents": documents,
        "pages": [(n, url, None) for n, url in enumerate(urls)],
        "benchmark": [
            (1, generate_text(3, 15)),
            (None, generate_text(4, 12)),
            (2, None),
        ],
        "labels": [(n, [1, 1, 0, None][n % 4], None) for n in range(50)],
    }
    return write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    """Directory of empty corpus tables."""
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), {})
