SELECT
    * REPLACE (
        CASE WHEN helpful_votes > helpful_fence THEN helpful_fence ELSE helpful_votes END
            AS helpful_votes,
        CASE WHEN total_votes > total_fence THEN total_fence ELSE total_votes END AS total_votes
    ),
    helpful_votes AS unclipped_votes
FROM (
    SELECT
        *,
        (SELECT fence FROM fences WHERE vote_column = 'helpful_votes') AS helpful_fence,
        (SELECT fence FROM fences WHERE vote_column = 'total_votes') AS total_fence
    FROM standardized
    WHERE marketplace = 'US' AND review_date IS NOT NULL AND star_rating IS NOT NULL
)
