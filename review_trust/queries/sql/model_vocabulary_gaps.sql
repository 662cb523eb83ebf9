SELECT
    token,
    sum(uses)::BIGINT AS occurrence_count,
    count(*) AS review_count,
    avg(star_rating) AS avg_rating
FROM clean
JOIN (SELECT review_body, token, count(*) AS uses FROM text_tokens GROUP BY ALL) USING (review_body)
WHERE token NOT IN (SELECT token FROM sentiment_model)
GROUP BY token
