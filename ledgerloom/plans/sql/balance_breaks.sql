SELECT line_id, statement_id, lag(line_id) OVER printed AS previous_line_id, amount, closing_balance,
    (lag(closing_balance) OVER printed + amount)::DECIMAL(28, 2) AS expected_balance,
    (closing_balance - expected_balance)::DECIMAL(28, 2) AS difference
FROM tidy_transactions
WINDOW printed AS (PARTITION BY statement_id ORDER BY line_no, line_id)
QUALIFY difference != 0
