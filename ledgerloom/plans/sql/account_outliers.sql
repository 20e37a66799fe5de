SELECT line_id, account_id, date, narration, category, merchant, -amount AS spend, cat_mean, cat_std,
    (spend - cat_mean) / cat_std AS z_score,
    row_number() OVER (PARTITION BY account_id ORDER BY round(z_score, 6) DESC, line_id) AS place
FROM build_ledger JOIN account_category_stats USING (account_id, category)
WHERE amount < 0 AND abs(z_score) > 2 + 1e-9
