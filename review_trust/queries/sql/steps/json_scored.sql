SELECT
    json_review_ingest.*,
    coalesce(score, 3) AS sentiment,
    0.7e0 * star_rating + 0.3e0 * sentiment AS own_score
FROM json_review_ingest LEFT JOIN text_scores USING (review_body)
