SELECT message_id, account_id, sent_at, category, merchant, -amount AS spend, cat_mean, cat_std,
    (spend - cat_mean) / cat_std AS z_score
FROM categorized_rows JOIN account_category_stats USING (account_id, category)
WHERE change_type = 'post' AND amount < 0 AND abs(z_score) > 2 + 1e-9
