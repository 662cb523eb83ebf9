SELECT
    product_category,
    count(*) AS product_count,
    sum(free.reviews)::BIGINT AS vine_reviews,
    sum(paid.reviews)::BIGINT AS other_reviews,
    avg(free.rating) AS vine_rating,
    avg(paid.rating) AS other_rating
FROM (
    SELECT product_category, product_id, count(*) AS reviews, avg(star_rating) AS rating
    FROM clean WHERE vine = 'Y' GROUP BY ALL
) AS free
JOIN (
    SELECT product_category, product_id, count(*) AS reviews, avg(star_rating) AS rating
    FROM clean WHERE vine = 'N' GROUP BY ALL
) AS paid USING (product_category, product_id)
GROUP BY product_category
