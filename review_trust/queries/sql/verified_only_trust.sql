SELECT
    product_id,
    count(*) AS review_count,
    count(*) FILTER (verified_purchase = 'Y') AS verified_count,
    avg(own_score) AS final_product_score,
    avg(own_score) FILTER (verified_purchase = 'Y') AS verified_score,
    avg(own_score) FILTER (verified_purchase IS DISTINCT FROM 'Y') AS other_score
FROM scored
GROUP BY product_id
