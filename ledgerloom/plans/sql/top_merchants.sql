SELECT merchant, sum(spend)::DECIMAL(28, 2) AS total_spent, count(*) AS transactions,
    (row_number() OVER (ORDER BY sum(spend) DESC, merchant))::INT AS place
FROM spend_transactions
GROUP BY merchant
QUALIFY place <= 10
