-- The raw rows that a query starts from.
SELECT * FROM raw_reviews
