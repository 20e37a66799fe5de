WITH sums AS (
    SELECT account_id, month, category, sum(-amount) AS spent
    FROM tidy_transactions JOIN categorize_with_account_rules USING (line_id, account_id)
    WHERE amount < 0 AND category != 'Income'
    GROUP BY ALL
)
SELECT account_id, month, list(category ORDER BY category) AS categories,
    list(coalesce(spent, 0)::DECIMAL(28, 2) ORDER BY category) AS spend,
    sum(spent)::DECIMAL(28, 2) AS total
FROM (SELECT DISTINCT account_id, month FROM sums)
JOIN (SELECT DISTINCT account_id, category FROM sums) USING (account_id)
LEFT JOIN sums USING (account_id, month, category)
GROUP BY account_id, month
