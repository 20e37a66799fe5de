WITH days AS (
    SELECT account_id, category, merchant, date, sum(spend) AS spend,
        date - lag(date) OVER (PARTITION BY account_id, category, merchant ORDER BY date) AS gap
    FROM spend_transactions
    WHERE line_id IN (SELECT line_id FROM dedupe_transactions)
    GROUP BY account_id, category, merchant, date
)
SELECT account_id, category, merchant, count(*) AS payment_days,
    count(*) FILTER (gap BETWEEN 25 AND 35) AS monthly_gaps,
    min(date) AS first_date, max(date) AS last_date, avg(spend) AS mean_spend,
    arg_max(spend, date)::DECIMAL(28, 2) AS last_spend
FROM days
GROUP BY account_id, category, merchant
HAVING payment_days >= 3 AND 4 * monthly_gaps >= 3 * count(gap)
