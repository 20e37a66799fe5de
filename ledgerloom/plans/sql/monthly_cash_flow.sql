SELECT month, sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS income,
    sum(if(amount < 0 AND category != 'Income', -amount, 0))::DECIMAL(28, 2) AS spend,
    (income - spend)::DECIMAL(28, 2) AS net
FROM build_ledger
GROUP BY month
