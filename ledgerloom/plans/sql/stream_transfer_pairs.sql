SELECT debit.message_id AS debit_message_id, credit.message_id AS credit_message_id,
    debit.account_id AS from_account_id, credit.account_id AS to_account_id, ref_no, credit.amount
FROM timely_posts AS debit JOIN timely_posts AS credit USING (ref_no)
WHERE regexp_full_match(ref_no, '\d{12}') AND debit.amount < 0 AND credit.amount = -debit.amount
    AND credit.account_id != debit.account_id
    AND credit.sent_at BETWEEN debit.sent_at AND debit.sent_at + INTERVAL 48 HOURS
