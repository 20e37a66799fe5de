SELECT category, transactions, share, place, count(spend) AS spend_rows,
    coalesce(sum(spend), 0)::DECIMAL(28, 2) AS total_spend, count(*) FILTER (is_outlier) AS outliers
FROM category_counts LEFT JOIN scored_spend USING (category)
GROUP BY ALL
