SELECT
    product_id,
    count(*) AS review_count,
    avg(star_rating) AS average_product_rating,
    avg(coalesce(full_score, 3)) AS bert_sentiment_score,
    0.7e0 * average_product_rating + 0.3e0 * bert_sentiment_score AS final_product_score
FROM clean LEFT JOIN whole_scores ON whole = review_body
GROUP BY product_id
