SELECT
    product_category,
    row_number() OVER (PARTITION BY product_category ORDER BY round(excess, 6) DESC, term)::INT
        AS place,
    term,
    complaint_count,
    excess
FROM (
    SELECT
        product_category,
        term,
        count(*) AS complaint_count,
        count(*) - in_category * (sum(count(*)) OVER (PARTITION BY term) / overall) AS excess
    FROM (
        SELECT *, unnest(list_distinct(regexp_extract_all(lower(review_body), '\p{L}+'))) AS term
        FROM complaints
    )
    GROUP BY product_category, term, in_category, overall
)
WHERE round(excess, 6) > 0
QUALIFY place <= 10
