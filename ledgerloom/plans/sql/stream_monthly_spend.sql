SELECT account_id, month, category, sum(-amount)::DECIMAL(28, 2) AS spend, count(*) AS transactions
FROM stream_feed_ledger
WHERE amount < 0 AND category != 'Income'
GROUP BY ALL
