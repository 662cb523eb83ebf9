-- Both vote counts of every US row, nulls included.
SELECT product_category, 'helpful_votes' AS vote_column, helpful_votes AS votes
FROM standardized WHERE marketplace = 'US'
UNION ALL
SELECT product_category, 'total_votes', total_votes
FROM standardized WHERE marketplace = 'US'
