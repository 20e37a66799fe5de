SELECT found.account_id, date, narration, ref_no, amount, closing_balance, category, merchant,
    min(line_id) AS line_id, count(DISTINCT file_id) AS files,
    first(file_id ORDER BY uploaded_at NULLS LAST, file_id) AS first_file_id
FROM categorized_rows AS found LEFT JOIN statement_files USING (file_id)
WHERE origin != 'feed'
GROUP BY ALL
