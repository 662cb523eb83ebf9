"""Text model coverage: truncated reviews and out-of-vocabulary tokens."""

from pyspark.sql import DataFrame

from review_trust.functions.columns import fingerprint, named
from review_trust.functions.text import MAX_CHARACTERS, chunk_model_input
from review_trust.operators.sentiment import Scorer
from review_trust.operators.token_counts import token_tallies


def score_full_texts(reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute first-chunk and full-text scores for reviews that exceed the model input limit.

    Chunks are regrouped by content, since a generated row id could change on task retry.
    Duplicates within an input partition collapse in the aggregation and are exploded back out.
    """
    review_keys = ["review_id", "product_id", "body_length"]
    chunks = (
        reviews.filter(f"octet_length(review_body) > {MAX_CHARACTERS}")
        .select(
            "review_id",
            "product_id",
            "review_body",
            *named(body_length="length(review_body)"),
        )
        .filter(f"body_length > {MAX_CHARACTERS}")
        .select(
            "*",
            *named(
                body_key=fingerprint(["review_body"]), origin="spark_partition_id()"
            ),
        )
        .selectExpr(
            *review_keys, "body_key", "origin", f"posexplode({chunk_model_input()})"
        )
        .withColumnRenamed("col", "review_body")
        .select("*", *named(piece_length="length(review_body)"))
    )
    return (
        scorer.score(chunks)
        .groupBy(*review_keys, "body_key", "origin")
        .agg(
            *named(
                piece_count="max(pos) + 1",
                truncated_score="max(bert_sentiment_score) FILTER (WHERE pos = 0)",
                full_score="sum(piece_length * bert_sentiment_score) / sum(piece_length)",
                copies="count_if(pos = 0)",
            )
        )
        .selectExpr("*", "explode(sequence(1, copies))")
        .select(*review_keys, "piece_count", "truncated_score", "full_score")
    )


def find_unknown_tokens(reviews: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return model input tokens missing from `vocabulary`, with their counts and mean rating.

    Tokens are aggregated before the vocabulary join to avoid hot keys. This uses a left join
    because the optimizer would push an anti join below the aggregation.
    """
    return (
        token_tallies(reviews)
        .groupBy("token")
        .agg(
            *named(
                occurrence_count="sum(uses)",
                review_count="sum(reviews)",
                avg_rating="sum(reviews * star_rating) / sum(reviews)",
            )
        )
        .join(vocabulary.select("token", *named(known="true")), "token", "left")
        .filter("known IS NULL")
        .drop("known")
    )
