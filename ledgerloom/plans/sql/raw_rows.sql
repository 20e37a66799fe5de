-- The seven raw cells of stored lines, upload records and feed messages, told apart by origin.
SELECT 'line' AS origin, * FROM statement_lines
UNION ALL BY NAME
SELECT DISTINCT 'feed' AS origin, * FROM bank_feed
UNION ALL BY NAME
SELECT 'upload' AS origin, file_id, account_id, record_no,
    cells[slots[1]] AS closing_balance, cells[slots[2]] AS txn_date, cells[slots[3]] AS deposit_amt,
    cells[slots[4]] AS narration, cells[slots[5]] AS ref_no, cells[slots[6]] AS value_dt,
    cells[slots[7]] AS withdrawal_amt
FROM upload_records JOIN upload_headers USING (file_id)
WHERE status = 'ok' AND record_no > 1
