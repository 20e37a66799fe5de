WITH latest AS (
    SELECT account_id, month,
        (row_number() OVER (PARTITION BY account_id ORDER BY month DESC))::INT AS recency
    FROM monthly_category_spend GROUP BY account_id, month
)
SELECT account_id, month, category, recency, coalesce(spend, 0) AS spend
FROM latest
JOIN (SELECT DISTINCT account_id, category FROM monthly_category_spend) USING (account_id)
LEFT JOIN monthly_category_spend USING (account_id, month, category)
WHERE recency <= 5
