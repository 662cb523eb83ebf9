SELECT
    'top_categories' AS report,
    'review_count' AS series,
    product_category AS item,
    review_count::DOUBLE AS figure
FROM top_categories
UNION ALL
SELECT 'rating_distribution', 'review_count', star_rating::TEXT, review_count
FROM rating_distribution
UNION ALL
SELECT 'rating_distribution', 'percentage', star_rating::TEXT, percentage FROM rating_distribution
UNION ALL
SELECT 'top_trusted_categories', 'avg_product_score', product_category, avg_product_score
FROM top_trusted_categories
UNION ALL
SELECT 'top_trusted_categories', 'avg_company_score', product_category, avg_company_score
FROM top_trusted_categories
UNION ALL
SELECT 'stage_row_counts', 'row_count', stage, row_count FROM stage_row_counts
UNION ALL
SELECT 'trust_score_histograms', score_kind, bin::TEXT, review_count FROM trust_score_histograms
