-- Where each upload's header has the seven columns, and which of them it lacks.
WITH located AS (
    SELECT file_id, csv_text IS NULL AS is_missing, list_transform(
        [['Closing Balance', 'closing_balance'], ['Date', 'date'], ['Deposit Amt.', 'deposit'],
         ['Narration', 'narration'], ['Chq./Ref.No.', 'ref_no'], ['Value Dt', 'value_date'],
         ['Withdrawal Amt.', 'withdrawal']],
        lambda names: {
            'name': names[2],
            'slot': least(list_position(cells, names[1]), list_position(cells, names[2]))
        }) AS places
    FROM statement_files
    LEFT JOIN (SELECT * FROM upload_records WHERE record_no = 1) USING (file_id)
)
SELECT file_id, [place.slot FOR place IN places] AS slots,
    if(is_missing, NULL, nullif(
        array_to_string([place.name FOR place IN places IF place.slot IS NULL], ','), ''
    )) AS missing_columns,
    CASE WHEN is_missing THEN 'missing' WHEN missing_columns IS NULL THEN 'ok'
        ELSE 'bad_header' END AS status
FROM located
