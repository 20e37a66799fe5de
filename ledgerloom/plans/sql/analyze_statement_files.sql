WITH spend AS (
    SELECT file_id, merchant, -amount AS spend,
        (spend - avg(spend) OVER peers) / stddev_samp(spend) OVER peers AS z_score,
        min(spend) OVER peers < max(spend) OVER peers AS varies
    FROM categorized_rows
    WHERE origin = 'upload' AND amount < 0 AND category != 'Income'
    WINDOW peers AS (PARTITION BY file_id, category)
), merchants AS (
    SELECT file_id, list(merchant ORDER BY spent DESC, merchant)[:10] AS names, sum(flagged) AS flagged
    FROM (
        SELECT file_id, merchant, sum(spend) AS spent,
            count(*) FILTER (varies AND abs(z_score) > 2 + 1e-9) AS flagged
        FROM spend GROUP BY ALL
    )
    GROUP BY file_id
), measures AS (
    SELECT file_id, count(DISTINCT month) AS months_covered, count(amount) AS transaction_count,
        sum(if(amount > 0, amount, 0))::DECIMAL(28, 2) AS total_income,
        sum(if(amount < 0, -amount, 0))::DECIMAL(28, 2) AS total_spend,
        (total_income - total_spend)::DECIMAL(28, 2) AS net_savings,
        if(total_income = 0, 0, net_savings / total_income * 100) AS savings_rate_pct,
        if(months_covered = 0, 0, total_spend / months_covered) AS avg_monthly_spend
    FROM upload_headers LEFT JOIN load_statement_files USING (file_id)
    WHERE status = 'ok'
    GROUP BY file_id
)
SELECT measures.*, coalesce(names, []) AS top_merchants, coalesce(flagged, 0)::BIGINT AS outlier_count
FROM measures LEFT JOIN merchants USING (file_id)
