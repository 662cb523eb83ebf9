"""Tests for the built-in corpus queries on sample, edge-case and empty tables."""

import pytest

from review_trust.llm import queries
from tests.support.background import run_selected
from tests.support.compare import assert_matches_sql

QUERIES_WITH_SQL = sorted(path.stem for path in queries.SQL_FOLDER.glob("*.sql"))
# Queries without reference SQL. Their operator tests check row values against a Python reference.
EXPECTED_SCHEMAS = {
    "pii_surrogates": "doc_id bigint, text string, n_replaced bigint, kinds string",
    "benchmark_contamination": """doc_id bigint, n_words bigint, n_hit bigint, n_items bigint,
        items_sha256 string, contaminated boolean, hit_offsets string""",
    "source_mixing": """doc_id bigint, source string, lang string, topic int, n_tokens bigint,
        probability double, sampled boolean""",
    "shuffled_shards": """doc_id bigint, size bigint, text_crc32 bigint, law string, shard int,
        slot bigint, grown_shard int""",
    "simhash_groups": """doc_id bigint, fingerprint string, component_id bigint,
        component_size bigint""",
    "quality_predictions": "doc_id bigint, held_out boolean, score double, predicted int",
}


@pytest.fixture(scope="module")
def outcomes(request, spark):
    def check_query(name: str, data_dir: str) -> None:
        result = getattr(queries, name)(spark, data_dir)
        if name in QUERIES_WITH_SQL:
            assert_matches_sql(
                result, (queries.SQL_FOLDER / f"{name}.sql").read_text(), data_dir
            )
            return
        assert result.dtypes == [
            tuple(column.split()) for column in EXPECTED_SCHEMAS[name].split(",")
        ]
        expected_ids = (
            queries.table(spark, data_dir, "documents").select("doc_id").collect()
        )
        assert sorted(row[:1] for row in result.collect()) == sorted(expected_ids)

    return run_selected(request, check_query)


@pytest.mark.parametrize("data", ["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *EXPECTED_SCHEMAS])
def test_query(outcomes, name, data):
    outcomes[name, data].result()
