SELECT account_id, month, income, spend, (income - spend)::DECIMAL(28, 2) AS net
FROM (
    SELECT account_id, month, sum(spend)::DECIMAL(28, 2) AS spend FROM spend_transactions GROUP BY ALL
)
LEFT JOIN (
    SELECT account_id, month, sum(amount)::DECIMAL(28, 2) AS income
    FROM build_ledger WHERE amount > 0 GROUP BY ALL
) USING (account_id, month)
