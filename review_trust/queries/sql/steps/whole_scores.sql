-- The scores of each distinct body from its pieces.
SELECT
    whole,
    count(*)::INT AS piece_count,
    first(coalesce(score, 3) ORDER BY start) AS truncated_score,
    sum(coalesce(score, 3) * length(review_body)) / length(whole) AS full_score
FROM body_pieces LEFT JOIN text_scores USING (review_body)
GROUP BY whole
