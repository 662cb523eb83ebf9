SELECT product_id, review_date, review_count, prior_count, avg_rating, verified_count
FROM (
    SELECT
        *,
        (
            SELECT count(*) FROM clean AS other
            WHERE other.product_id = busy.product_id
                AND other.review_date BETWEEN busy.review_date - 30 AND busy.review_date - 1
        ) AS prior_count
    FROM (
        SELECT
            product_id,
            review_date,
            count(*) AS review_count,
            avg(star_rating) AS avg_rating,
            count(*) FILTER (verified_purchase = 'Y') AS verified_count
        FROM clean
        GROUP BY product_id, review_date
        HAVING review_count >= 5
    ) AS busy
)
WHERE review_count > prior_count
