WITH
    points AS (
        SELECT
            least(floor(16 * (round(sentiment, 6) - 1)), 63)::INT AS step,
            count(*) AS reviews,
            sum(star_rating) AS stars
        FROM scored
        WHERE review_body <> ''
        GROUP BY step
    ),
    runs AS (
        SELECT
            head.step AS first_step,
            tail.step AS last_step,
            sum(tail.stars) OVER so_far / sum(tail.reviews) OVER so_far AS rating
        FROM points AS head JOIN points AS tail ON head.step <= tail.step
        WINDOW so_far AS (PARTITION BY head.step ORDER BY tail.step)
    )
SELECT
    step AS sentiment_step,
    reviews AS review_count,
    stars / reviews AS avg_rating,
    min(highest) AS calibrated_rating
FROM (
    SELECT step, reviews, stars, last_step, max(rating) AS highest
    FROM points JOIN runs ON step BETWEEN first_step AND last_step
    GROUP BY ALL
)
GROUP BY ALL
