WITH layouts (date_layout, shape, as_iso) AS (VALUES
    ('d/M/yyyy', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\2-\1'),
    ('M/d/yyyy', '(\d\d?)/(\d\d?)/(\d{4})', '\3-\1-\2'),
    ('d-M-yyyy', '(\d\d?)-(\d\d?)-(\d{4})', '\3-\2-\1'),
    ('d.M.yyyy', '(\d\d?)\.(\d\d?)\.(\d{4})', '\3-\2-\1'),
    ('d/M/yy', '(\d\d?)/(\d\d?)/(\d\d)', '20\3-\2-\1'),
    ('yyyy-M-d', '(\d{4})-(\d\d?)-(\d\d?)', '\1-\2-\3')
), readings AS (
    SELECT cell, is_turned, date_layout, try_cast(regexp_replace(cell, shape, as_iso) AS DATE) AS day
    FROM cell_readings, layouts, (VALUES (true), (false)) AS orders (is_turned)
    WHERE regexp_full_match(cell, shape) AND year(day) > 0
        AND date_layout != if(is_turned, 'd/M/yyyy', 'M/d/yyyy')
), audited AS (
    SELECT *, verdict = 'month_first' AS turned
    FROM cleaned_rows JOIN date_order_audit USING (statement_id)
    WHERE origin = 'line'
)
SELECT line_id, account_id, statement_id, line_no, booked.day AS date,
    strftime(booked.day, '%Y-%m') AS month, narration, ref_no, withdrawal, deposit, amount,
    direction, closing_balance, valued.day AS value_date,
    coalesce(category, 'Uncategorized') AS category, merchant, booked.date_layout
FROM audited
JOIN readings AS booked ON booked.cell = txn_date AND booked.is_turned = turned
LEFT JOIN readings AS valued ON valued.cell = value_dt AND valued.is_turned = turned
JOIN narrations USING (narration)
LEFT JOIN (SELECT * FROM keyword_matches WHERE rule_set = 'live' AND place = 1) USING (narration)
