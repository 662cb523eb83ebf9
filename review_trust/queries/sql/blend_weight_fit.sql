WITH
    cases AS (
        SELECT star_rating, r, s
        FROM clean
        JOIN (
            SELECT product_id, avg(star_rating) AS r, avg(sentiment) AS s
            FROM scored WHERE review_date < DATE '2015-01-01' GROUP BY product_id
        ) USING (product_id)
        WHERE review_date >= DATE '2015-01-01'
    ),
    best AS (
        SELECT CASE WHEN max(abs(r - s)) < 1e-12 THEN 0.7e0
            ELSE least(1, greatest(0, sum((star_rating - s) * (r - s)) / sum((r - s) ^ 2)))
        END AS w
        FROM cases
    )
SELECT
    count(*) AS case_count,
    max(w) AS rating_weight,
    sqrt(avg((star_rating - (w * r + (1 - w) * s)) ^ 2)) AS fitted_rmse,
    sqrt(avg((star_rating - (0.7e0 * r + 0.3e0 * s)) ^ 2)) AS standard_rmse
FROM (SELECT *, (SELECT w FROM best) AS w FROM cases)
