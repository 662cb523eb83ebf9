SELECT review_id, product_id, marketplace, review_date, star_rating, reason
FROM sorted_out
WHERE reason IS NOT NULL
