SELECT account_id, month, category, spend, count(*) OVER alike AS peers,
    (rank() OVER (alike ORDER BY spend) - 1) / count(*) OVER alike AS share_below,
    median(spend::DOUBLE) OVER alike AS peer_median
FROM monthly_category_spend
WINDOW alike AS (PARTITION BY month, category)
