SELECT
    product_parent,
    count(*) AS review_count,
    count(DISTINCT product_id) AS product_count,
    final_company_score,
    rank() OVER (ORDER BY round(final_company_score, 6) DESC) AS place,
    cume_dist() OVER (ORDER BY round(final_company_score, 6)) AS share_at_or_below
FROM clean JOIN company_trust_scores USING (product_parent)
GROUP BY product_parent, final_company_score
