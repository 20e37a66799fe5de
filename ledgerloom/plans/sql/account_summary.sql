SELECT account_id, account_type,
    count(DISTINCT month) AS months_covered, count(amount) AS transaction_count,
    sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS total_income,
    sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS total_spend,
    (total_income - total_spend)::DECIMAL(28, 2) AS net_savings,
    if(total_income = 0, 0, net_savings / total_income * 100) AS savings_rate_pct,
    if(months_covered = 0, 0, total_spend / months_covered) AS avg_monthly_spend
FROM accounts FULL JOIN tidy_transactions USING (account_id)
GROUP BY account_id, account_type
