SELECT account_id, month, category, count(*) AS transactions,
    sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS money_in,
    sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS money_out
FROM categorized_rows
WHERE origin = 'upload'
GROUP BY ALL
