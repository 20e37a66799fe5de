SELECT account_id, stated_balance AS balance, sent_at AS as_of, message_id,
    min(stated_balance) OVER (PARTITION BY account_id) AS lowest_balance
FROM cleaned_rows
WHERE change_type = 'post' AND date IS NOT NULL AND stated_balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY sent_at DESC, message_id DESC) = 1
