SELECT
    product_category,
    review_body,
    count(*) OVER (PARTITION BY product_category) AS in_category,
    count(*) OVER () AS overall
FROM clean
WHERE star_rating IN (1, 2)
