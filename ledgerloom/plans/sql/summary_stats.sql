SELECT count(DISTINCT month) AS months_covered, count(*) AS transaction_count,
    coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28, 2) AS total_income,
    coalesce(sum(-amount) FILTER (amount < 0), 0)::DECIMAL(28, 2) AS total_spend,
    (total_income - total_spend)::DECIMAL(28, 2) AS net_savings,
    if(total_income = 0, 0, net_savings / total_income * 100) AS savings_rate_pct,
    if(months_covered = 0, 0, total_spend / months_covered) AS avg_monthly_spend
FROM tidy_transactions
