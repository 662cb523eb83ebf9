SELECT
    product_category,
    review_year,
    verified,
    count(*) AS review_count,
    count(DISTINCT customer_id) AS customer_count,
    avg(star_rating) AS avg_rating,
    avg(sentiment) AS avg_sentiment
FROM (
    SELECT
        *,
        year(review_date)::INT AS review_year,
        coalesce(verified_purchase = 'Y', false) AS verified
    FROM scored
)
GROUP BY CUBE (product_category, review_year, verified)
HAVING count(*) > 0
