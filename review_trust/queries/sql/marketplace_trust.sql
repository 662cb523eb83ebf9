SELECT
    product_id,
    marketplace,
    count(*) AS review_count,
    avg(star_rating) AS avg_rating,
    avg(sentiment) AS avg_sentiment,
    avg(own_score) AS marketplace_score,
    max(in_us) AS us_score,
    max(everywhere) AS overall_score
FROM (
    SELECT
        *,
        avg(own_score) FILTER (marketplace = 'US') OVER (PARTITION BY product_id) AS in_us,
        avg(own_score) OVER (PARTITION BY product_id) AS everywhere
    FROM scored
)
GROUP BY product_id, marketplace
