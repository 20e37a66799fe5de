SELECT account_id, merchant, sum(spend)::DECIMAL(28, 2) AS total_spent, count(*) AS transactions,
    (row_number() OVER (PARTITION BY account_id ORDER BY sum(spend) DESC, merchant))::INT AS place
FROM spend_transactions
GROUP BY account_id, merchant
QUALIFY place <= 10
