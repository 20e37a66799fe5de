SELECT line_id, category, spend, (spend - cat_mean) / nullif(cat_std, 0) AS z_score,
    coalesce(abs(z_score) > 2 + 1e-9, false) AS is_outlier
FROM spend_transactions JOIN category_stats USING (category)
