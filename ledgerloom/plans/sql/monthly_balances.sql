WITH closes AS (
    SELECT account_id, date, last(closing_balance ORDER BY statement_id, line_no, line_id) AS balance
    FROM dedupe_transactions GROUP BY ALL
), calendar AS (
    SELECT account_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM closes GROUP BY account_id
)
SELECT account_id, strftime(calendar.date, '%Y-%m') AS month, count(*)::INT AS days,
    avg(balance) AS average_balance, min(balance) AS lowest_balance,
    arg_max(balance, calendar.date) AS end_balance
FROM calendar ASOF JOIN closes USING (account_id, date)
GROUP BY ALL
