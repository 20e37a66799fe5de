SELECT line_id, account_id, statement_id, line_no, date, narration, ref_no, amount, closing_balance,
    count(*) OVER same AS copies, count(DISTINCT statement_id) OVER same AS statement_count
FROM tidy_transactions
WINDOW same AS (PARTITION BY account_id, date, narration, ref_no, amount, closing_balance)
QUALIFY line_id = min(line_id) OVER same
