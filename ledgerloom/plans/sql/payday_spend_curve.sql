SELECT category,
    if(payday IS NULL, -1, least(date - payday, 31))::INT AS days_since_pay,
    count(*) AS transactions, sum(spend)::DECIMAL(28, 2) AS spend,
    count(DISTINCT spent.account_id) AS account_count
FROM spend_transactions AS spent
ASOF LEFT JOIN (
    SELECT DISTINCT account_id, date AS payday
    FROM categorized_rows WHERE origin = 'line' AND amount > 0 AND shouted LIKE '%SALARY%'
) AS paid ON paid.account_id = spent.account_id AND date >= payday
GROUP BY ALL
