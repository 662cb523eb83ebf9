SELECT verified_purchase, count(*) AS review_count, avg(star_rating) AS avg_rating
FROM clean
GROUP BY ALL
