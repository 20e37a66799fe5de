SELECT statement_id, count(*) AS raw_lines,
    count(*) FILTER (date IS NULL) AS dropped_lines,
    count(date) FILTER (direction = 'credit') AS credits,
    count(date) FILTER (direction = 'debit') AS debits,
    count(date) FILTER (amount = 0) AS zero_amounts,
    count(date) FILTER (withdrawal != 0 AND deposit != 0) AS both_sides,
    count(date) FILTER (value_date IS NULL) AS null_value_dates,
    count(date) FILTER (narration = '') AS empty_narrations,
    sum(if(date IS NULL, 0, coerced))::BIGINT AS coerced_amounts
FROM cleaned_rows
WHERE origin = 'line'
GROUP BY statement_id
