SELECT
    product_id,
    avg(own_score) FILTER (arrived_at < DATE '2015-01-01') AS old_score,
    avg(own_score) AS new_score,
    CASE WHEN old_score IS NULL THEN 'new' WHEN new_score > old_score THEN 'up' ELSE 'down' END
        AS movement,
    count(*) FILTER (arrived_at >= DATE '2015-01-01') AS added_reviews
FROM scored
GROUP BY product_id
HAVING round(old_score, 6) IS DISTINCT FROM round(new_score, 6)
