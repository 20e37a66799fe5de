WITH covered AS (
    SELECT DISTINCT account_id,
        unnest(generate_series(period_start, period_end, INTERVAL 1 DAY))::DATE AS day
    FROM statements WHERE period_start <= period_end
)
SELECT account_id, lag(day) OVER (PARTITION BY account_id ORDER BY day) + 1 AS gap_start,
    day - 1 AS gap_end, (day - gap_start)::INT AS missing_days
FROM covered
QUALIFY missing_days > 0
