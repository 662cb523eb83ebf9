SELECT
    review_id,
    count(*) AS row_count,
    count(DISTINCT [*COLUMNS(* EXCLUDE arrived_at)]) AS version_count,
    count(DISTINCT arrived_at) AS delivery_count,
    min(arrived_at)::DATE AS first_arrival,
    max(arrived_at)::DATE AS last_arrival
FROM delivered
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING count(*) > 1
