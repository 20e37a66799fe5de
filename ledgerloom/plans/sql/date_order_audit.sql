SELECT statement_id,
    count(date) FILTER (month_first_date IS NULL) AS day_first_only,
    count(month_first_date) FILTER (date IS NULL) AS month_first_only,
    count(*) FILTER (date != month_first_date) AS ambiguous,
    count(*) FILTER (date IS NULL AND month_first_date IS NULL) AS unreadable,
    ['unknown', 'day_first', 'month_first', 'mixed'][
        1 + sign(day_first_only) + 2 * sign(month_first_only)] AS verdict
FROM cleaned_rows
WHERE origin = 'line'
GROUP BY statement_id
