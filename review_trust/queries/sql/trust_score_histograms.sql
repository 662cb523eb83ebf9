SELECT score_kind, bin, lower_edge, upper_edge, count(*) AS review_count
FROM (
    SELECT 'product' AS score_kind, round(final_product_score, 6) AS score FROM master_trust_table
    UNION ALL
    SELECT 'company', round(final_company_score, 6) FROM master_trust_table
)
JOIN (
    SELECT range::INT AS bin, 0.75e0 + bin / 4 AS lower_edge, 1e0 + bin / 4 AS upper_edge
    FROM range(1, 17)
) ON score >= lower_edge AND (score < upper_edge OR bin = 16)
GROUP BY ALL
