SELECT
    product_category,
    vote_column,
    own.q1,
    own.q3,
    own.fence,
    count(*) FILTER (votes > own.fence) AS above_own,
    count(*) FILTER (votes > fences.fence) AS above_global
FROM vote_values
JOIN fences USING (vote_column)
JOIN (
    SELECT
        product_category,
        vote_column,
        quantile_disc(votes, 0.25) AS q1,
        quantile_disc(votes, 0.75) AS q3,
        q3 + 1.5e0 * (q3::BIGINT - q1) AS fence
    FROM vote_values
    WHERE votes IS NOT NULL
    GROUP BY product_category, vote_column
) AS own USING (product_category, vote_column)
GROUP BY ALL
