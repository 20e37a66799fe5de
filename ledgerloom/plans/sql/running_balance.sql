SELECT line_id, account_id, row_number() OVER so_far AS seq, date, amount, closing_balance,
    (first(closing_balance - amount) OVER so_far + sum(amount) OVER so_far)::DECIMAL(28, 2) AS balance,
    (closing_balance - balance)::DECIMAL(28, 2) AS drift
FROM dedupe_transactions
WINDOW so_far AS (PARTITION BY account_id ORDER BY date, statement_id, line_no, line_id)
