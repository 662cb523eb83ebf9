SELECT
    clean.*,
    coalesce(score, 3) AS sentiment,
    0.7e0 * star_rating + 0.3e0 * sentiment AS own_score
FROM clean LEFT JOIN text_scores USING (review_body)
