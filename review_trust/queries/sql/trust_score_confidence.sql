SELECT
    product_id,
    n AS review_count,
    score AS final_product_score,
    CASE WHEN n > 1 THEN greatest(1, score - margin) END AS lower_bound,
    CASE WHEN n > 1 THEN least(5, score + margin) END AS upper_bound,
    (n * score + 10 * (SELECT avg(own_score) FROM scored)) / (n + 10) AS smoothed_score
FROM (
    SELECT
        product_id,
        count(*) AS n,
        avg(own_score) AS score,
        1.96e0 * stddev_samp(own_score) / sqrt(n) AS margin
    FROM scored
    GROUP BY product_id
)
