SELECT
    product_category,
    row_number() OVER (
        PARTITION BY product_category
        ORDER BY round(final_product_score, 6) DESC, count(*) DESC, product_id
    )::INT AS place,
    product_id,
    count(*) AS review_count,
    final_product_score
FROM clean JOIN product_trust_scores USING (product_id)
GROUP BY product_category, product_id, final_product_score
HAVING count(*) >= 5
QUALIFY place <= 10
