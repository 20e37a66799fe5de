SELECT row_number() OVER (ORDER BY date, line_id) - 1 AS row_no,
    line_id, account_id, date, narration, amount
FROM tidy_transactions
