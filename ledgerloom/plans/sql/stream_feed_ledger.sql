SELECT entry_id, message_id, account_id, date, month, narration, ref_no, withdrawal, deposit, amount,
    direction, closing_balance, value_date, category, merchant
FROM categorized_rows
WHERE change_type != 'void' AND message_id IN (
    SELECT last(message_id ORDER BY sent_at, message_id) FROM bank_feed GROUP BY entry_id
)
