SELECT
    review_body,
    unnest(regexp_extract_all(
        lower(substr(review_body, 1, 1000)), '[\p{L}\p{N}]+|[^\t-\r\x{85}\p{Z}]'
    )[:512]) AS token
FROM (SELECT DISTINCT review_body FROM texts)
