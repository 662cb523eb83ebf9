SELECT
    product_id,
    sum(weight) AS total_weight,
    sum(weight * star_rating) / total_weight AS weighted_rating,
    sum(weight * sentiment) / total_weight AS weighted_sentiment,
    sum(weight * own_score) / total_weight AS weighted_score
FROM (SELECT *, CASE WHEN helpful_votes > 0 THEN 1 + helpful_votes ELSE 1 END AS weight FROM scored)
GROUP BY product_id
