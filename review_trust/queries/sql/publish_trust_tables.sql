SELECT
    'review_master' AS table_name,
    count(*) AS row_count,
    count(DISTINCT product_id) AS product_count,
    count(DISTINCT product_parent) AS parent_count,
    avg(star_rating) AS mean_score
FROM clean
UNION ALL
SELECT 'product_scores', count(*), count(DISTINCT product_id), NULL, avg(final_product_score)
FROM product_trust_scores
UNION ALL
SELECT 'parent_scores', count(*), NULL, count(DISTINCT product_parent), avg(final_company_score)
FROM company_trust_scores
UNION ALL
SELECT
    'master_trust_score',
    count(*),
    count(DISTINCT product_id),
    count(DISTINCT product_parent),
    avg(final_product_score)
FROM master_trust_table
