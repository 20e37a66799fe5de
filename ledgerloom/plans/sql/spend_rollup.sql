WITH located AS (
    SELECT spent.*, coalesce(nullif(upper(replace(
        regexp_replace(city, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'SS')), ''),
        'UNKNOWN') AS city
    FROM spend_transactions AS spent LEFT JOIN accounts USING (account_id)
)
SELECT level, if(level >= 1, city, 'ALL') AS city, if(level >= 2, category, 'ALL') AS category,
    if(level = 3, month, 'ALL') AS month, sum(spend)::DECIMAL(28, 2) AS spend,
    count(*) AS transactions, count(DISTINCT account_id) AS account_count
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM located)
GROUP BY 1, 2, 3, 4
