SELECT account_id, month, category, sum(spend)::DECIMAL(28, 2) AS spend, count(*) AS transactions
FROM spend_transactions
GROUP BY ALL
