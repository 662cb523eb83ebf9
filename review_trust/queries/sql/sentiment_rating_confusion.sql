SELECT
    star_rating,
    floor(round(sentiment, 6) + 0.5)::INT AS text_stars,
    count(*) AS review_count,
    count(*) / sum(count(*)) OVER (PARTITION BY star_rating) AS rating_share
FROM scored
WHERE review_body <> ''
GROUP BY star_rating, text_stars
