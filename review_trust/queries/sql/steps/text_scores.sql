-- Expected stars of the texts with a known token. All other texts score 3.
SELECT
    review_body,
    list_sum(list_transform(odds, lambda chance, stars: chance * stars)) / list_sum(odds) AS score
FROM (
    SELECT review_body, list_transform(logits, lambda logit: exp(logit - list_max(logits))) AS odds
    FROM (
        SELECT review_body, [sum(w1), sum(w2), sum(w3), sum(w4), sum(w5)] AS logits
        FROM text_tokens JOIN sentiment_model USING (token)
        GROUP BY review_body
    )
)
