SELECT month, rail, direction, count(*) AS transactions, count(DISTINCT account_id) AS account_count,
    sum(abs(amount))::DECIMAL(28, 2) AS total,
    total / nullif(sum(total) OVER (PARTITION BY month, direction), 0) AS share,
    avg(value_date - date) AS mean_value_lag
FROM tidy_transactions JOIN narrations USING (narration)
GROUP BY month, rail, direction
