SELECT coalesce(ledger.month, 'ALL') AS month, count(*) AS transactions,
    count(*) FILTER (category = 'Uncategorized') AS uncategorized,
    count(*) FILTER (category = 'Transfer') AS catch_all,
    uncategorized / nullif(transactions, 0) AS uncategorized_share
FROM build_ledger AS ledger
GROUP BY ROLLUP (ledger.month)
