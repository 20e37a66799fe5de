SELECT account_id, 'summary' AS section,
    unnest(['months_covered', 'transaction_count', 'total_income', 'total_spend', 'net_savings',
        'savings_rate_pct', 'avg_monthly_spend']) AS item,
    NULL::INT AS place,
    unnest([months_covered::DOUBLE, transaction_count, total_income, total_spend, net_savings,
        savings_rate_pct, avg_monthly_spend]) AS figure
FROM account_summary WHERE transaction_count > 0
UNION ALL
SELECT account_id, 'monthly', month || '|' || category, NULL, spend FROM monthly_category_spend
UNION ALL
SELECT account_id, 'category', category,
    (row_number() OVER (PARTITION BY account_id ORDER BY sum(spend) DESC, category))::INT, sum(spend)
FROM spend_transactions GROUP BY account_id, category
UNION ALL
SELECT account_id, 'merchant', merchant, place, total_spent FROM top_merchants_per_account
UNION ALL
SELECT account_id, 'outlier', line_id::VARCHAR, place::INT, z_score
FROM account_outliers WHERE place <= 20
