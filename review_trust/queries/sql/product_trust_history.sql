SELECT
    product_id,
    date_trunc('month', review_date)::DATE AS month_start,
    count(*) OVER (months RANGE CURRENT ROW) AS review_count,
    count(*) OVER months AS reviews_to_date,
    avg(own_score) OVER months AS score_to_date,
    avg(own_score) OVER (months RANGE 11 PRECEDING) AS score_12_months
FROM scored
WINDOW months AS (PARTITION BY product_id ORDER BY year(review_date) * 12 + month(review_date))
QUALIFY row_number() OVER (PARTITION BY product_id, date_trunc('month', review_date)) = 1
