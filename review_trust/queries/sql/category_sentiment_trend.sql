SELECT
    product_category,
    year(review_date)::INT AS review_year,
    count(*) AS review_count,
    avg(sentiment) AS avg_sentiment
FROM scored
GROUP BY ALL
