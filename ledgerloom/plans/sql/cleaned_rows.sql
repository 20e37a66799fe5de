-- All raw rows with their cells cleaned; date is null in those that loading drops.
SELECT raw.* EXCLUDE (narration, ref_no, closing_balance),
    booked.day_first AS date,
    strftime(booked.day_first, '%Y-%m') AS month,
    told.clean_text AS narration,
    numbered.clean_text AS ref_no,
    coalesce(paid.money, 0) AS withdrawal,
    coalesce(received.money, 0) AS deposit,
    (deposit - withdrawal)::DECIMAL(18, 2) AS amount,
    if(amount < 0, 'debit', 'credit') AS direction,
    coalesce(stated.money, 0) AS closing_balance,
    valued.day_first AS value_date,
    booked.month_first AS month_first_date,
    booked.is_missing AS date_is_missing,
    stated.money AS stated_balance,
    paid.is_coerced::INT + received.is_coerced::INT + stated.is_coerced::INT AS coerced
FROM raw_rows AS raw
JOIN cell_readings AS booked ON booked.cell = coalesce(raw.txn_date, '')
JOIN cell_readings AS told ON told.cell = coalesce(raw.narration, '')
JOIN cell_readings AS numbered ON numbered.cell = coalesce(raw.ref_no, '')
JOIN cell_readings AS valued ON valued.cell = coalesce(raw.value_dt, '')
JOIN cell_readings AS paid ON paid.cell = coalesce(raw.withdrawal_amt, '')
JOIN cell_readings AS received ON received.cell = coalesce(raw.deposit_amt, '')
JOIN cell_readings AS stated ON stated.cell = coalesce(raw.closing_balance, '')
