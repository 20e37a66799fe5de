SELECT line_id, account_id, date, category, spend, count(*) OVER earlier AS baseline_rows,
    avg(spend) OVER earlier AS baseline_mean, stddev_samp(spend) OVER earlier AS baseline_std,
    (spend - baseline_mean) / baseline_std AS z_score
FROM spend_transactions
WINDOW earlier AS (
    PARTITION BY account_id, category ORDER BY date
    RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY baseline_rows >= 5 AND min(spend) OVER earlier < max(spend) OVER earlier
    AND abs(z_score) > 2 + 1e-9
