SELECT
    product_id,
    count(*) AS review_count,
    avg(star_rating) AS avg_rating,
    avg(sentiment) AS avg_sentiment,
    avg_rating - avg_sentiment AS rating_gap
FROM scored
WHERE review_body <> ''
GROUP BY product_id
HAVING review_count >= 5 AND round(rating_gap, 6) > 1
