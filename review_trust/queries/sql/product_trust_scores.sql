SELECT
    product_id,
    avg(star_rating) AS average_product_rating,
    avg(sentiment) AS bert_sentiment_score,
    0.7e0 * average_product_rating + 0.3e0 * bert_sentiment_score AS final_product_score
FROM scored
GROUP BY product_id
