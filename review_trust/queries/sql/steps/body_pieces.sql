-- The consecutive pieces of each distinct body.
SELECT review_body AS whole, start, substr(review_body, start, 1000) AS review_body
FROM (
    SELECT review_body, unnest(range(1, length(review_body) + 1, 1000)) AS start
    FROM (SELECT DISTINCT review_body FROM clean)
)
