SELECT
    product_parent,
    avg(product.average_product_rating) AS average_product_rating,
    avg(sentiment) AS bert_sentiment_score,
    0.7e0 * avg(product.average_product_rating) + 0.3e0 * avg(sentiment) AS final_company_score
FROM scored JOIN product_trust_scores AS product USING (product_id)
GROUP BY product_parent
