SELECT
    *,
    max(place) FILTER (rating_percent = 70) OVER (PARTITION BY product_id) - place AS places_gained
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY rating_percent ORDER BY round(product_score, 6) DESC) AS place
    FROM (
        SELECT
            product_id,
            rating_percent,
            rating_percent / 100 * average_product_rating
                + (1 - rating_percent / 100) * bert_sentiment_score AS product_score
        FROM (SELECT *, unnest([0, 30, 50, 70, 100]) AS rating_percent FROM product_trust_scores)
    )
)
