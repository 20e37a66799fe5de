SELECT line_id, date, narration, category, merchant, spend, cat_mean, cat_std, z_score,
    row_number() OVER (ORDER BY round(z_score, 6) DESC, line_id) AS place
FROM scored_spend JOIN build_ledger USING (line_id, category) JOIN category_stats USING (category)
WHERE is_outlier
