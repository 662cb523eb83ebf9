SELECT
    vote_column,
    count(votes) AS value_count,
    q1,
    q3,
    fence,
    count(*) FILTER (votes > fence) AS clipped_count,
    coalesce(sum(votes - fence) FILTER (votes > fence), 0) AS votes_removed,
    max(votes) AS max_value
FROM fences LEFT JOIN vote_values USING (vote_column)
GROUP BY vote_column, q1, q3, fence
