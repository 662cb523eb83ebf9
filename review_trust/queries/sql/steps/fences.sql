SELECT
    vote_column,
    quantile_disc(votes, 0.25) AS q1,
    quantile_disc(votes, 0.75) AS q3,
    q3 + 1.5e0 * (q3::BIGINT - q1) AS fence
FROM (VALUES ('helpful_votes'), ('total_votes')) AS names (vote_column)
LEFT JOIN vote_values USING (vote_column)
GROUP BY vote_column
