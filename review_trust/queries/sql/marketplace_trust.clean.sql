SELECT product_id, marketplace, review_body, greatest(1, least(5, numbers[1])) AS star_rating
FROM typed
WHERE product_id IS NOT NULL AND written_on IS NOT NULL AND numbers[1] IS NOT NULL
