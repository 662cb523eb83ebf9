"""Test splitting rows into matched and unmatched sets by `KeyList` membership."""

import pytest

from review_trust.operators import key_lists
from review_trust.operators.key_lists import KeyList
from tests.support.compare import assert_rows


@pytest.mark.parametrize("words", [1, 8, key_lists.FILTER_WORDS])
def test_split_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, everything_is_hot, words
):
    monkeypatch.setattr(key_lists, "FILTER_WORDS", words)
    keys = [*map(str, range(600)), *["0", "1", None] * 20]
    lookup_keys = {str(i) for i in range(0, 900, 3)}
    df = spark.createDataFrame([(1, key) for key in keys], "other int, id string")
    key_list = KeyList.of(
        spark.createDataFrame(zip([*lookup_keys, "0", None]), "id string"), "id"
    )
    assert_rows(key_list.listed(df), [(1, key) for key in keys if key in lookup_keys])
    assert_rows(
        key_list.unlisted(df), [(1, key) for key in keys if key not in lookup_keys]
    )
    assert key_list.words.count() <= words


def test_key_type_coercion_matches_join_semantics(spark):
    key_list = KeyList.of(spark.sql("SELECT '1' AS id"), "id")
    assert_rows(key_list.listed(spark.range(3)), [(1,)])
    assert_rows(key_list.unlisted(spark.range(3)), [(0,), (2,)])


def test_empty_key_list_matches_no_rows(spark):
    key_list = KeyList.of(spark.range(0), "id")
    assert_rows(key_list.listed(spark.range(2)), [])
    assert_rows(key_list.unlisted(spark.range(2)), [(0,), (1,)])
