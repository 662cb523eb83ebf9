SELECT
    product_id,
    count(*) AS review_count,
    count(*) FILTER (is_kept) AS latest_count,
    avg(own_score) AS final_product_score,
    avg(own_score) FILTER (is_kept) AS latest_score
FROM (
    SELECT
        *,
        review_id IS NULL OR 1 = row_number() OVER (
            PARTITION BY review_id
            ORDER BY
                arrived_at DESC,
                total_votes DESC NULLS LAST,
                helpful_votes DESC NULLS LAST,
                star_rating DESC,
                review_date DESC,
                product_id DESC,
                review_body DESC NULLS LAST
        ) AS is_kept
    FROM scored
)
GROUP BY product_id
