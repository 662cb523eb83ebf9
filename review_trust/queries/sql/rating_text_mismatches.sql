SELECT
    review_id,
    product_id,
    customer_id,
    star_rating,
    sentiment AS bert_sentiment_score,
    CASE WHEN star_rating > sentiment THEN 'stars_higher' ELSE 'text_higher' END AS mismatch
FROM scored
WHERE round(abs(star_rating - sentiment), 6) > 2
