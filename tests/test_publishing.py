"""Test publishing with precomputed ratings and erasing customers from published tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from review_trust.operators.sentiment import ModelScorer
from review_trust.plans import erasure, publish
from review_trust.sources.stores import FolderStore
from tests.support.commands import run_command
from tests.support.compare import assert_rows, data_files
from tests.support.faults import stopping
from tests.support.metrics import collect_operator_metrics
from tests.support.models import LiteralModel
from tests.support.tables import make_clean_df, make_review


def test_publish_preserves_precomputed_product_rating(spark, tmp_path):
    rows = [
        make_review(review_id=rating, review_body="1") for rating in ("2", "4", None)
    ]
    rows += [
        make_review(
            review_id=None, product_id="P2", product_parent=None, review_body="5"
        )
    ]
    rating_col = F.col("review_id").cast("double")
    clean_df = make_clean_df(spark, rows).withColumn(
        "average_product_rating", rating_col
    )
    store = FolderStore(spark, str(tmp_path))
    master_df = publish.publish_all(clean_df, ModelScorer(LiteralModel()), store).master
    expected = [
        *((rating, 1.0, 2.4, 2.4) for rating in (2.0, 4.0, None)),
        (None, 5.0, None, None),
    ]
    assert_rows(master_df.select(master_df.columns[4:]), expected)


@pytest.mark.parametrize("is_stopped", [False, True])
def test_erasure_removes_all_customer_data_without_rescoring(
    spark, tmp_path, model, is_stopped
):
    rows = [
        make_review(customer_id="leaver", star_rating=1, review_body="private"),
        make_review(
            customer_id="leaver",
            product_id="P2",
            product_parent="gone",
            review_body="private",
        ),
        make_review(customer_id="Leaver", product_parent="B", review_body="x"),
        make_review(customer_id=None, product_parent=None, review_body="x"),
    ]
    tables_dir = tmp_path / "tables"
    store = FolderStore(spark, str(tables_dir))
    publish.publish_all(
        make_clean_df(spark, rows), ModelScorer(model), store, erasable=True
    )
    scored_texts = model.texts
    erasure_ids_df = spark.sql(
        "VALUES ('leaver'), ('leaver'), ('unknown'), (NULL) AS ids(customer_id)"
    )
    erasure_ids_df.write.parquet(str(tmp_path / "leavers"))
    if is_stopped:
        with stopping(erasure, "replace_together", call=2):
            erasure.erase_customers(erasure_ids_df, store)
        store.replace(publish.REVIEW_TABLE, spark.range(0))
    erasure.erase_customers(erasure_ids_df, store)

    # None of company B's reviews were erased, but its product's mean rating increased to 5.
    expected = [
        ("product", "P1", 2, 2, 4.4),
        ("company", "B", 1, 1, 4.4),
        ("company", None, 1, 1, 4.4),
    ]
    assert_rows(erasure.reconcile_scores(store), expected)
    stored_files = data_files(tables_dir)
    contents = str([pq.read_table(path).to_pylist() for path in stored_files])
    assert (
        "private" not in contents
        and "leaver" not in contents
        and model.texts == scored_texts
    )
    run_command(spark, tmp_path, "erase ./leavers --folder ./tables")
    assert data_files(tables_dir) == stored_files


def test_erasure_rejects_stale_sentiments_from_previous_publish(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path))
    scorer = ModelScorer(LiteralModel())
    for customer_id, erasable in (("earlier", True), ("later", False)):
        clean_df = make_clean_df(
            spark, [make_review(customer_id=customer_id, review_body="1")]
        )
        publish.publish_all(clean_df, scorer, store, erasable=erasable)
    stored_files = data_files(tmp_path)
    with pytest.raises(ValueError, match="erasable"):
        erasure.erase_customers(spark.sql("SELECT 'later' AS customer_id"), store)
    assert data_files(tmp_path) == stored_files


def test_numeric_id_erases_only_exact_string_match(spark, tmp_path):
    rows = [
        make_review(customer_id=customer_id, review_body="1")
        for customer_id in ("7", "007", "seven")
    ]
    store = FolderStore(spark, str(tmp_path))
    publish.publish_all(
        make_clean_df(spark, rows), ModelScorer(LiteralModel()), store, erasable=True
    )
    erasure.erase_customers(spark.sql("SELECT 7 AS customer_id"), store)
    assert_rows(
        store.read(publish.REVIEW_TABLE).select("customer_id"), [("007",), ("seven",)]
    )


def test_erasure_does_not_shuffle_retained_review_text(spark, tmp_path, configure):
    shuffle_record_counts = []

    class InstrumentedStore(FolderStore):
        def replace(self, name, df, partition_by=()):
            if "review_body" in df.columns:
                shuffle_record_counts.extend(
                    collect_operator_metrics(df, "Exchange", "shuffleRecordsWritten")
                )
            return super().replace(name, df, partition_by)

    rows = [
        make_review(customer_id=customer_id, review_body="1")
        for customer_id in range(500)
    ]
    store = FolderStore(spark, str(tmp_path))
    publish.publish_all(
        make_clean_df(spark, rows), ModelScorer(LiteralModel()), store, erasable=True
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    erasure_ids_df = spark.range(10).toDF("customer_id")
    erasure.erase_customers(erasure_ids_df, InstrumentedStore(spark, str(tmp_path)))
    assert max(shuffle_record_counts) == 10
    retained_ids = [(str(customer_id),) for customer_id in range(10, 500)]
    assert_rows(store.read(publish.REVIEW_TABLE).select("customer_id"), retained_ids)
