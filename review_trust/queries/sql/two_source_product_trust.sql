SELECT
    product_id,
    count(*) FILTER (origin = 1) AS first_count,
    count(*) FILTER (origin = 2) AS second_count,
    avg(own_score) FILTER (origin = 1) AS first_score,
    avg(own_score) FILTER (origin = 2) AS second_score,
    avg(own_score) AS combined_score
FROM (
    SELECT product_id, own_score, 1 AS origin FROM scored
    UNION ALL
    SELECT product_id, own_score, 2 FROM json_scored
)
GROUP BY product_id
