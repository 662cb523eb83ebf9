SELECT review_id, product_id, review_date, sentiment AS bert_sentiment_score FROM scored
