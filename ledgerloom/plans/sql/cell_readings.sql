-- Every distinct raw cell, read as text, as a date and as money. A null cell reads like ''.
WITH cells AS (
    SELECT DISTINCT coalesce(cell, '') AS cell
    FROM (
        SELECT unnest([txn_date, narration, ref_no, value_dt, withdrawal_amt, deposit_amt,
            closing_balance]) AS cell
        FROM raw_rows
    )
), prepared AS (
    SELECT cell,
        cell IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS is_missing,
        regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped,
        regexp_replace(replace(cell, ',', ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS digits,
        regexp_full_match(cell, '\d{1,2}/\d{1,2}/\d{4}') AND cell NOT LIKE '%/0000' AS is_slashed
    FROM cells
)
SELECT cell, is_missing,
    if(is_missing, '', stripped) AS clean_text,
    if(is_slashed, try_strptime(cell, '%d/%m/%Y')::DATE, NULL) AS day_first,
    if(is_slashed, try_strptime(cell, '%m/%d/%Y')::DATE, NULL) AS month_first,
    CASE
        WHEN NOT regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN NULL
        WHEN abs(try_cast(digits AS DOUBLE)) < 0.001 THEN 0
        ELSE try_cast(digits AS DECIMAL(38, 2))
    END AS number,
    if(abs(number) < 1000000000000000, number, NULL)::DECIMAL(18, 2) AS money,
    NOT is_missing AND digits != '' AND money IS NULL AS is_coerced
FROM prepared
