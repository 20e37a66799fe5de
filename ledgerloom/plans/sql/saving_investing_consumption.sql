SELECT account_id, month,
    sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS income,
    sum(if(amount < 0 AND category NOT IN ('Income', 'Investments', 'Loan EMI'), -amount, 0))
        ::DECIMAL(28, 2) AS consumption,
    sum(if(amount < 0 AND category IN ('Investments', 'Loan EMI'), -amount, 0))
        ::DECIMAL(28, 2) AS investing,
    sum(if(amount < 0 AND category = 'Income', -amount, 0))::DECIMAL(28, 2) AS income_debits,
    sum(amount)::DECIMAL(28, 2) AS saved,
    if(income = 0, 0, (saved + investing) / income * 100) AS true_savings_rate_pct
FROM build_ledger
GROUP BY account_id, month
