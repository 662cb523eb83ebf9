SELECT
    product_id,
    count(DISTINCT burst.review_date) AS burst_days,
    count(burst.review_date) AS burst_reviews,
    count(*) AS review_count,
    avg(own_score) AS final_product_score,
    avg(own_score) FILTER (burst.review_date IS NULL) AS calm_score
FROM scored LEFT JOIN review_bursts AS burst USING (product_id, review_date)
GROUP BY product_id
HAVING burst_days > 0
