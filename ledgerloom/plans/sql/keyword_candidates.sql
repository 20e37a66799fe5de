SELECT word, count(*) FILTER (is_open) AS open_rows, count(*) AS all_rows,
    count(DISTINCT account_id) FILTER (is_open) AS account_count,
    sum(if(is_open AND amount < 0, -amount, 0))::DECIMAL(28, 2) AS open_spend
FROM ledger_words
GROUP BY word
HAVING open_rows >= 5
