SELECT statement_id, count(amount) AS transactions,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS net_amount, opening_balance,
    arg_min(closing_balance - amount, line_no)::DECIMAL(28, 2) AS implied_opening,
    arg_max(closing_balance, line_no) AS last_closing,
    (last_closing - opening_balance - net_amount)::DECIMAL(28, 2) AS difference,
    CASE WHEN count(statements.account_id) = 0 THEN 'no_sheet' WHEN transactions = 0 THEN 'no_lines'
        WHEN opening_balance IS NULL THEN 'no_opening' WHEN difference = 0 THEN 'balanced'
        ELSE 'off' END AS status
FROM statements FULL JOIN tidy_transactions USING (statement_id)
GROUP BY statement_id, opening_balance
