WITH chosen AS (
    SELECT * FROM build_ledger WHERE month = '2025-03'
), spent AS (
    SELECT line_id, category, merchant, -amount AS spend,
        if(min(spend) OVER alike = max(spend) OVER alike, 0,
            (spend - avg(spend) OVER alike) / stddev_samp(spend) OVER alike) AS z_score
    FROM chosen WHERE amount < 0 AND category != 'Income'
    WINDOW alike AS (PARTITION BY category)
), sums AS (
    SELECT count(*) AS lines, coalesce(sum(amount) FILTER (amount > 0), 0) AS came,
        coalesce(sum(-amount) FILTER (amount < 0), 0) AS went
    FROM chosen
)
SELECT 'summary' AS section,
    unnest(['months_covered', 'transaction_count', 'total_income', 'total_spend', 'net_savings',
        'savings_rate_pct', 'avg_monthly_spend']) AS item,
    NULL::INT AS place,
    unnest([sign(lines)::DOUBLE, lines, came, went, came - went,
        if(came = 0, 0, (came - went) / came * 100), went]) AS figure
FROM sums
UNION ALL
SELECT 'category', category, (row_number() OVER (ORDER BY sum(spend) DESC, category))::INT, sum(spend)
FROM spent GROUP BY category
UNION ALL
SELECT 'merchant', merchant,
    (row_number() OVER (ORDER BY sum(spend) DESC, merchant))::INT AS place, sum(spend)
FROM spent GROUP BY merchant QUALIFY place <= 10
UNION ALL
SELECT 'outlier', line_id::VARCHAR,
    (row_number() OVER (ORDER BY round(z_score, 6) DESC, line_id))::INT AS place, z_score
FROM spent WHERE abs(z_score) > 2 + 1e-9 QUALIFY place <= 20
