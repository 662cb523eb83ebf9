SELECT review_id, product_id, star_rating, sentiment AS bert_sentiment_score FROM scored
