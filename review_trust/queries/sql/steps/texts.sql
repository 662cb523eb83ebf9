-- The texts that a query has scored.
SELECT review_body FROM clean
