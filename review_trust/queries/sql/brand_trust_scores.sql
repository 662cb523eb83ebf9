SELECT
    nullif(lower(trim(store, ' ')), '') AS brand,
    count(*) AS review_count,
    count(DISTINCT product_id) AS product_count,
    avg(star_rating) AS avg_rating,
    avg(sentiment) AS avg_sentiment,
    avg(own_score) AS brand_score
FROM json_scored LEFT JOIN newest_listings USING (product_parent)
GROUP BY brand
