WITH split AS (
    SELECT line_id, narration, rail, string_split(narration, '-') AS fields,
        if(rail = 'upi', list_position([field LIKE '%@%' FOR field IN fields], true), NULL) AS spot
    FROM tidy_transactions JOIN narrations USING (narration)
)
SELECT line_id, rail, lower(fields[spot]) AS address, fields[spot + 1] AS bank_code,
    fields[spot + 2] AS payment_ref,
    if(len(fields) > spot + 2, array_to_string(fields[spot + 3:], '-'), NULL) AS remark,
    if(rail IN ('pos', 'ecom', 'atm'),
        nullif(regexp_extract(narration, '\d{6}XXXXXX\d{4}'), ''), NULL) AS card
FROM split
