SELECT
    customer_id,
    count(*) AS review_count,
    count(DISTINCT product_id) AS product_count,
    count(*) FILTER (verified_purchase = 'Y') AS verified_count,
    avg(star_rating) AS avg_rating,
    max(same_day) AS busiest_day_count,
    avg(abs(star_rating - by_others)) AS avg_distance
FROM (
    SELECT
        *,
        count(*) OVER (PARTITION BY customer_id, review_date) AS same_day,
        avg(star_rating) OVER (
            PARTITION BY product_id ORDER BY customer_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS by_others
    FROM clean
)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
