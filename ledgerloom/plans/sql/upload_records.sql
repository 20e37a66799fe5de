-- The records of every upload that are not blank, numbered from 1, as lists of unquoted cells.
WITH split AS (
    SELECT file_id, account_id, list_filter(
        list_transform(
            regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\n])+'),
            lambda record: rtrim(record, chr(13))),
        lambda record: NOT regexp_full_match(record, ' *')) AS records
    FROM statement_files
), numbered AS (
    SELECT file_id, account_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM split
)
SELECT file_id, account_id, record_no, list_transform(
    regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
    lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM numbered
