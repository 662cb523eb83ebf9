SELECT
    column_name,
    coalesce(sum(uses) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    coalesce(sum(uses) FILTER (trim(value, ' ') = ''), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count,
    max(length(value))::INT AS max_length,
    first(value ORDER BY uses DESC, value) FILTER (value IS NOT NULL) AS top_value,
    max(uses) FILTER (value IS NOT NULL) AS top_count
FROM (SELECT column_name FROM (DESCRIBE raw_reviews) WHERE column_name <> 'arrived_at')
LEFT JOIN (
    SELECT column_name, value, count(*) AS uses
    FROM raw_reviews
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE arrived_at)))
    GROUP BY ALL
) USING (column_name)
GROUP BY column_name
