WITH own_legs AS (
    SELECT DISTINCT unnest([debit_line_id, credit_line_id]) AS line_id, true AS is_own
    FROM match_transfers WHERE own_transfer
), marked AS (
    SELECT account_id, is_own,
        if(is_own, NULL, amount) AS kept, if(is_own, NULL, strftime(date, '%Y-%m')) AS month
    FROM dedupe_transactions LEFT JOIN own_legs USING (line_id)
)
SELECT holder_id, count(DISTINCT account_id) AS account_count,
    count(*) FILTER (is_own) AS own_transfer_rows,
    count(DISTINCT month) AS months_covered, count(kept) AS transaction_count,
    sum(if(kept > 0, kept, 0))::DECIMAL(28, 2) AS total_income,
    sum(if(kept < 0, -kept, 0))::DECIMAL(28, 2) AS total_spend,
    (total_income - total_spend)::DECIMAL(28, 2) AS net_savings,
    if(total_income = 0, 0, net_savings / total_income * 100) AS savings_rate_pct,
    if(months_covered = 0, 0, total_spend / months_covered) AS avg_monthly_spend
FROM accounts LEFT JOIN marked USING (account_id)
WHERE holder_id IS NOT NULL
GROUP BY holder_id
