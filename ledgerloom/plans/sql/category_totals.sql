SELECT category, sum(spend)::DECIMAL(28, 2) AS spend,
    (row_number() OVER (ORDER BY sum(spend) DESC, category))::INT AS place
FROM spend_transactions
GROUP BY category
