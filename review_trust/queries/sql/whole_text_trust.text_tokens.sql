SELECT
    review_body,
    unnest(regexp_extract_all(lower(review_body), '[\p{L}\p{N}]+|[^\t-\r\x{85}\p{Z}]')) AS token
FROM (SELECT DISTINCT review_body FROM texts)
