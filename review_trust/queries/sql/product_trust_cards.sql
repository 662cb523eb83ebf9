SELECT
    product_id,
    main_title AS product_title,
    main_parent AS product_parent,
    final_product_score,
    final_company_score,
    star_counts,
    top_review_id
FROM product_labels
JOIN product_trust_scores USING (product_id)
JOIN (
    SELECT
        product_id,
        [
            count(*) FILTER (star_rating = 1),
            count(*) FILTER (star_rating = 2),
            count(*) FILTER (star_rating = 3),
            count(*) FILTER (star_rating = 4),
            count(*) FILTER (star_rating = 5)
        ] AS star_counts,
        first(review_id ORDER BY unclipped_votes DESC NULLS LAST, review_date DESC, review_id)
            FILTER (review_id IS NOT NULL) AS top_review_id
    FROM clean
    GROUP BY product_id
) USING (product_id)
LEFT JOIN company_trust_scores AS company ON company.product_parent = main_parent
