SELECT
    'product' AS score_kind,
    product_id AS scored_id,
    count(*) AS review_count,
    avg(own_score) AS final_score
FROM scored
GROUP BY product_id
UNION ALL
SELECT 'company', product_parent, count(*), avg(0.7e0 * average_product_rating + 0.3e0 * sentiment)
FROM scored JOIN product_trust_scores USING (product_id)
GROUP BY product_parent
