SELECT category, count(*) AS transactions, avg(spend) AS cat_mean,
    if(count(*) > 1 AND min(spend) = max(spend), 0, stddev_samp(spend)) AS cat_std
FROM spend_transactions
GROUP BY category
