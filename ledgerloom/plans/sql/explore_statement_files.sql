WITH loaded AS (
    SELECT *, if(amount < 0 AND category != 'Income', -amount, NULL) AS spend
    FROM categorized_rows WHERE origin = 'upload'
), measures AS (
    SELECT count(DISTINCT month) AS months_covered, count(*) AS transaction_count,
        coalesce(sum(amount) FILTER (amount > 0), 0) AS total_income,
        coalesce(sum(-amount) FILTER (amount < 0), 0) AS total_spend,
        total_income - total_spend AS net_savings,
        if(total_income = 0, 0, net_savings / total_income * 100) AS savings_rate_pct,
        if(months_covered = 0, 0, total_spend / months_covered) AS avg_monthly_spend
    FROM loaded
), scores AS (
    SELECT file_id, record_no, min(spend) OVER peers < max(spend) OVER peers AS varies,
        (spend - avg(spend) OVER peers) / stddev_samp(spend) OVER peers AS z_score
    FROM loaded WHERE spend > 0
    WINDOW peers AS (PARTITION BY category)
)
SELECT 'summary' AS section, item, NULL::BIGINT AS place, figure
FROM (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM measures) ON COLUMNS(*) INTO NAME item VALUE figure)
UNION ALL
SELECT 'count', category, row_number() OVER (ORDER BY count(*) DESC, category), count(*)
FROM loaded GROUP BY category
UNION ALL
SELECT 'monthly', month || '|' || category, NULL, sum(spend)
FROM loaded WHERE spend > 0 GROUP BY month, category
UNION ALL
SELECT 'merchant', merchant, row_number() OVER (ORDER BY sum(spend) DESC, merchant) AS rank, sum(spend)
FROM loaded WHERE spend > 0 GROUP BY merchant QUALIFY rank <= 10
UNION ALL
SELECT 'outlier', file_id || '|' || (record_no - 1),
    row_number() OVER (ORDER BY round(z_score, 6) DESC, file_id, record_no), z_score
FROM scores WHERE varies AND abs(z_score) > 2 + 1e-9
UNION ALL
SELECT 'savings', month, NULL, sum(amount) FILTER (amount > 0) - sum(spend)
FROM loaded GROUP BY month HAVING sum(spend) > 0
