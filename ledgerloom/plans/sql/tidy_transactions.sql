SELECT line_id, account_id, statement_id, line_no, date, month, narration, ref_no, withdrawal,
    deposit, amount, direction, closing_balance, value_date
FROM cleaned_rows
WHERE origin = 'line' AND date IS NOT NULL
