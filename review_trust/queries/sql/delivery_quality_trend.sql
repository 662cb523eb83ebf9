SELECT
    *,
    rejected_count / row_count AS rejected_share,
    sum(rejected_count) OVER earlier / sum(row_count) OVER earlier AS prior_share,
    coalesce(
        rejected_count * sum(row_count) OVER earlier
            > 2 * row_count * sum(rejected_count) OVER earlier,
        false
    ) AS jumped
FROM (
    SELECT
        date_trunc('month', arrived_at)::DATE AS month_start,
        count(*) AS row_count,
        count(reason) AS rejected_count,
        count(*) FILTER (reason IS NULL AND arrived_at::DATE - written_on > 7) AS late_count
    FROM sorted_out
    GROUP BY ALL
)
WINDOW earlier AS (
    ORDER BY year(month_start) * 12 + month(month_start) RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING
)
