SELECT
    row_number() OVER (ORDER BY count(*) DESC, product_category)::INT AS place,
    product_category,
    count(*) AS review_count
FROM clean
GROUP BY product_category
QUALIFY place <= 10
