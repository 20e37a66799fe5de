-- Each ledger row with each of its distinct words; a row is open if no specific rule knows it.
SELECT DISTINCT line_id, account_id, amount, category IN ('Uncategorized', 'Transfer') AS is_open,
    unnest(regexp_extract_all(shouted, '[A-Z]{4,}')) AS word
FROM categorized_rows
WHERE origin = 'line'
