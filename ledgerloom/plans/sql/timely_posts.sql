-- The feed's dated postings that arrived within a day of being sent, each once.
SELECT message_id, account_id, sent_at, ref_no, amount
FROM cleaned_rows
WHERE change_type = 'post' AND date IS NOT NULL AND received_at <= sent_at + INTERVAL 24 HOURS
