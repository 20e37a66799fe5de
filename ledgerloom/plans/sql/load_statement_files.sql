SELECT file_id, account_id, date, month, narration, ref_no, withdrawal, deposit, amount, direction,
    closing_balance, value_date
FROM cleaned_rows
WHERE origin = 'upload' AND date IS NOT NULL
