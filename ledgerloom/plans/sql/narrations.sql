-- Every distinct cleaned narration, in upper case and with its merchant and payment rail.
WITH printed AS (
    SELECT DISTINCT narration, CASE
        WHEN narration LIKE 'POS%' THEN nullif(regexp_extract(narration,
            '^POS[\t-\r\x85\pZ]+[^\t-\r\x85\pZ]+[\t-\r\x85\pZ]+(.+?)[\t-\r\x85\pZ]+'
            || '(NEW DELHI|GURGAON|NOIDA|BENGALURU|MUMBAI)$', 1), '')
        WHEN regexp_matches(narration, '^UPI-[^-]+-') THEN split_part(narration, '-', 2)
        WHEN narration LIKE 'ACH D-%' THEN split_part(narration, '-', 2)
        WHEN narration LIKE 'CHQ PAID%-%' THEN string_split(narration, '-')[-1]
    END AS payee
    FROM cleaned_rows
), in_runs AS (
    SELECT *, regexp_extract_all(
        regexp_replace(payee, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+') AS runs
    FROM printed
)
SELECT narration, upper(replace(narration, 'ß', 'SS')) AS shouted,
    CASE
        WHEN payee IS NOT NULL THEN coalesce(array_to_string(
            [if(run[1] = 'ß', 'Ss', upper(run[1])) || lower(run[2:]) FOR run IN runs], ''), '')
        WHEN narration LIKE 'NWD-%' THEN 'ATM Withdrawal'
        WHEN narration LIKE 'CHQ PAID%' THEN 'Cheque Payment'
        ELSE 'Other'
    END AS merchant,
    CASE
        WHEN narration LIKE 'UPI-%' THEN 'upi' WHEN narration LIKE 'POS %' THEN 'pos'
        WHEN narration LIKE 'ECOM PUR/%' THEN 'ecom' WHEN narration LIKE 'NEFT %' THEN 'neft'
        WHEN narration LIKE 'ACH D-%' THEN 'ach' WHEN narration LIKE 'NWD-%' THEN 'atm'
        WHEN narration LIKE 'CHQ PAID%' THEN 'cheque' WHEN narration LIKE 'INT.PD%' THEN 'interest'
        ELSE 'other'
    END AS rail
FROM in_runs
