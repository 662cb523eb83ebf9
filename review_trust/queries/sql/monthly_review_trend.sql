SELECT
    year(review_date)::INT AS review_year,
    month(review_date)::INT AS review_month,
    count(*) AS review_count,
    avg(star_rating) AS avg_rating
FROM clean
GROUP BY ALL
