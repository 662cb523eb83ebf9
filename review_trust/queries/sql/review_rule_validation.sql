SELECT rule_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (review_id IS NULL) AS review_id_present,
        count(*) FILTER (product_parent IS NULL) AS parent_present,
        count(*) FILTER (id_uses > 1) AS review_id_unique,
        count(*) FILTER (coalesce(helpful_votes, -1) < 0 OR coalesce(total_votes, -1) < 0)
            AS votes_valid,
        count(*) FILTER (helpful_votes > total_votes) AS helpful_within_total,
        count(*) - count(*) FILTER (vine IN ('Y', 'N') AND verified_purchase IN ('Y', 'N'))
            AS flags_valid,
        count(*) FILTER (review_date > arrived_at::DATE) AS date_not_future
    FROM (SELECT *, count(review_id) OVER (PARTITION BY review_id) AS id_uses FROM standardized)
) UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE checked_rows)))
