SELECT lines.* EXCLUDE (landed_at), if(date_is_missing, 'missing_date', 'bad_date') AS reason
FROM statement_lines AS lines JOIN cleaned_rows USING (line_id)
WHERE date IS NULL
