SELECT line_id, account_id, date, month, category, merchant, -amount AS spend
FROM build_ledger
WHERE amount < 0 AND category != 'Income'
