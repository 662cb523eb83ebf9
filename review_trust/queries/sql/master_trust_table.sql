SELECT
    product_id,
    product_parent,
    product_title,
    product_category,
    product.average_product_rating,
    sentiment AS bert_sentiment_score,
    final_product_score,
    final_company_score
FROM scored
JOIN product_trust_scores AS product USING (product_id)
LEFT JOIN company_trust_scores USING (product_parent)
