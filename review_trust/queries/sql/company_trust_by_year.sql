SELECT
    present.*,
    past.company_score AS previous_score,
    CASE
        WHEN round(present.company_score, 6) > round(previous_score, 6) THEN 'up'
        WHEN round(present.company_score, 6) < round(previous_score, 6) THEN 'down'
        WHEN previous_score IS NOT NULL THEN 'same'
    END AS direction
FROM company_years AS present
LEFT JOIN company_years AS past
    ON past.product_parent = present.product_parent AND past.review_year = present.review_year - 1
