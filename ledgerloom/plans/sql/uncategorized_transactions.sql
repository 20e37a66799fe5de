SELECT line_id, account_id, date, narration, amount FROM build_ledger WHERE category = 'Uncategorized'
