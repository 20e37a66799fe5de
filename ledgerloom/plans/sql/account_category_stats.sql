-- Mean and standard deviation for each account and category whose spends vary.
SELECT account_id, category, avg(spend) AS cat_mean, stddev_samp(spend) AS cat_std
FROM spend_transactions
GROUP BY account_id, category
HAVING min(spend) < max(spend)
