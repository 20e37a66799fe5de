SELECT file_id, status, missing_columns,
    if(status = 'ok', count(record_no), NULL) AS records,
    records - count(date) AS dropped_records
FROM upload_headers LEFT JOIN cleaned_rows USING (file_id)
GROUP BY file_id, status, missing_columns
