SELECT
    row_number() OVER (ORDER BY round(avg(final_product_score), 6) DESC, product_category)::INT
        AS place,
    product_category,
    avg(final_product_score) AS avg_product_score,
    avg(final_company_score) AS avg_company_score
FROM master_trust_table
GROUP BY product_category
QUALIFY place <= 15
