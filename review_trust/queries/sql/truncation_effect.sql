SELECT review_id, product_id, length(whole)::INT AS body_length, whole_scores.* EXCLUDE (whole)
FROM clean JOIN whole_scores ON whole = review_body
WHERE length(whole) > 1000
