SELECT
    star_rating,
    count(*) AS review_count,
    sum(count(*)) OVER ()::BIGINT AS total_reviews,
    round_even(1000 * review_count / total_reviews, 0) / 10 AS percentage
FROM clean
GROUP BY star_rating
