SELECT * FROM standardized
WHERE marketplace = 'US' AND review_date IS NOT NULL AND star_rating IS NOT NULL
