SELECT
    product_parent,
    year(review_date)::INT AS review_year,
    count(*) AS review_count,
    0.7e0 * avg(product_rating) + 0.3e0 * avg(sentiment) AS company_score
FROM (
    SELECT *, avg(star_rating) OVER (PARTITION BY product_id, year(review_date)) AS product_rating
    FROM scored
)
WHERE product_parent IS NOT NULL
GROUP BY ALL
