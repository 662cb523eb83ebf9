SELECT
    review_id,
    product_id,
    star_rating,
    avg(star_rating) OVER (PARTITION BY product_id) AS average_product_rating
FROM clean
