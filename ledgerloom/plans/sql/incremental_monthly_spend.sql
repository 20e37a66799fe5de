SELECT spent.account_id, month, category, sum(spend)::DECIMAL(28, 2) AS spend,
    count(*) AS transactions,
    CASE WHEN max(landed_at) < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'kept'
        WHEN min(landed_at) >= TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 'inserted'
        ELSE 'updated' END AS last_change
FROM spend_transactions AS spent JOIN statement_lines USING (line_id)
GROUP BY ALL
