WITH calendar AS (
    SELECT account_id, category, strftime(unnest(generate_series(
        (min(month) || '-01')::DATE, (max(month) || '-01')::DATE, INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM monthly_category_spend GROUP BY account_id, category
), filled AS (
    SELECT account_id, category, month, coalesce(spend, 0) AS spend
    FROM calendar LEFT JOIN monthly_category_spend USING (account_id, category, month)
)
SELECT *,
    (spend - lag(spend) OVER series)::DECIMAL(28, 2) AS month_change,
    (spend - lag(spend, 12) OVER series)::DECIMAL(28, 2) AS year_change,
    avg(spend) OVER (series ROWS 2 PRECEDING) AS average_3m
FROM filled
WINDOW series AS (PARTITION BY account_id, category ORDER BY month)
