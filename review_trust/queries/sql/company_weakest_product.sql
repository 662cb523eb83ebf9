SELECT product_parent, final_company_score, product_id, product_reviews, score_without
FROM (
    SELECT
        product_parent,
        product_id,
        count(*) AS product_reviews,
        sum(sum(0.7e0 * average_product_rating + 0.3e0 * sentiment)) OVER siblings
            / sum(count(*)) OVER siblings AS score_without
    FROM scored JOIN product_trust_scores USING (product_id)
    GROUP BY product_parent, product_id
    WINDOW siblings AS (
        PARTITION BY product_parent
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
JOIN company_trust_scores USING (product_parent)
WHERE score_without IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_parent ORDER BY round(score_without, 6) DESC, product_id
) = 1
