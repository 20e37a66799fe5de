SELECT line_id, account_id, statement_id, line_no, date, month, narration, ref_no, withdrawal,
    deposit, amount, direction, closing_balance, value_date, category, merchant
FROM categorized_rows
WHERE origin = 'line'
