SELECT
    product_category,
    count(*) AS review_count,
    avg(abs(star_rating - sentiment)) AS mean_abs_gap,
    count(*) FILTER (round(abs(star_rating - sentiment), 6) <= 1) AS within_one_count,
    CASE WHEN count(DISTINCT star_rating) > 1 AND count(DISTINCT round(sentiment, 6)) > 1
        THEN corr(star_rating, sentiment)
    END AS correlation
FROM scored
WHERE review_body <> ''
GROUP BY product_category
