SELECT debit.line_id AS debit_line_id, credit.line_id AS credit_line_id,
    debit.account_id AS from_account_id, credit.account_id AS to_account_id, debit.date,
    credit.amount, coalesce(payer.holder_id = payee.holder_id, false) AS own_transfer
FROM dedupe_transactions AS debit
JOIN dedupe_transactions AS credit ON credit.ref_no = debit.ref_no AND credit.amount = -debit.amount
    AND credit.account_id != debit.account_id AND credit.date - debit.date IN (0, 1)
LEFT JOIN accounts AS payer ON payer.account_id = debit.account_id
LEFT JOIN accounts AS payee ON payee.account_id = credit.account_id
WHERE debit.amount < 0 AND regexp_full_match(debit.ref_no, '\d{12}')
