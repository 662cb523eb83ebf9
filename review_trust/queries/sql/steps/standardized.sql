SELECT * EXCLUDE (numbers, written_on) REPLACE (
    CASE WHEN marketplace = 'US' THEN 'US' ELSE 'OTHER' END AS marketplace,
    trim(product_title, ' ') AS product_title,
    coalesce(trim(product_category, ' '), 'unknown') AS product_category,
    CASE WHEN numbers[1] > 5 THEN 5 WHEN numbers[1] < 1 THEN 1 ELSE numbers[1] END AS star_rating,
    CASE WHEN helpful_votes IS NULL THEN 0 ELSE numbers[2] END AS helpful_votes,
    CASE WHEN total_votes IS NULL THEN 0 ELSE numbers[3] END AS total_votes,
    written_on AS review_date
)
FROM typed
WHERE product_id IS NOT NULL
