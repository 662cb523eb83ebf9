SELECT
    date_trunc('month', review_date)::DATE AS month_start,
    count(*) FILTER (arrived_at < DATE '2015-01-01') AS rows_before,
    count(*) AS rows_after,
    avg(star_rating) AS avg_rating,
    rows_after > rows_before AS touched
FROM clean
GROUP BY month_start
