SELECT
    product_id,
    count(*) AS review_count,
    sum(weight) AS recent_weight,
    avg(own_score) AS final_product_score,
    sum(weight * own_score) / recent_weight AS recent_score
FROM (
    SELECT *, 0.5e0 ^ ((max(dated) OVER (PARTITION BY product_id) - dated) / 365) AS weight
    FROM (SELECT *, least(review_date, arrived_at::DATE) AS dated FROM scored)
)
GROUP BY product_id
