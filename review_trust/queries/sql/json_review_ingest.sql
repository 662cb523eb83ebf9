SELECT
    customer_id,
    product_id,
    product_parent,
    coalesce(trim(main_category, ' '), 'unknown') AS product_category,
    least(5, greatest(1, trunc(rating)))::INT AS star_rating,
    coalesce(votes, 0) AS helpful_votes,
    verified_purchase,
    review_headline,
    review_body,
    try(epoch_ms(millis))::DATE AS review_date
FROM json_fields LEFT JOIN newest_listings USING (product_parent)
WHERE product_id IS NOT NULL AND rating IS NOT NULL AND year(review_date) BETWEEN 1 AND 9999
