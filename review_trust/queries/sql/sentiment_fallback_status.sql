SELECT
    review_id,
    product_id,
    CASE
        WHEN coalesce(review_body, '') = '' THEN 'missing'
        WHEN contains(substr(review_body, 1, 1000), chr(65533)) THEN 'failed'
        ELSE 'scored'
    END AS score_status,
    CASE WHEN score_status = 'scored' THEN sentiment ELSE 3 END AS bert_sentiment_score
FROM scored
