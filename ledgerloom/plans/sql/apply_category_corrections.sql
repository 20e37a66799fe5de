SELECT line_id, ledger.category AS rule_category, chosen AS label,
    coalesce(chosen, ledger.category) AS category,
    coalesce(chosen != ledger.category, false) AS corrected
FROM build_ledger AS ledger
LEFT JOIN (
    SELECT line_id, first(category ORDER BY labeled_at DESC, category) AS chosen
    FROM category_labels WHERE category IS NOT NULL GROUP BY line_id
) USING (line_id)
