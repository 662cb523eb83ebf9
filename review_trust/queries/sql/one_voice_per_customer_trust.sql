SELECT
    product_id,
    sum(reviews)::BIGINT AS review_count,
    count(*) AS voice_count,
    avg(score) AS voice_score
FROM (
    SELECT product_id, count(*) AS reviews, avg(own_score) AS score
    FROM scored WHERE customer_id IS NOT NULL GROUP BY product_id, customer_id
    UNION ALL
    SELECT product_id, 1, own_score FROM scored WHERE customer_id IS NULL
)
GROUP BY product_id
