SELECT line_id, account_id, month, amount, ledger.category AS old_category,
    coalesce(draft.category, 'Uncategorized') AS new_category, rule_id AS new_rule_id
FROM build_ledger AS ledger
LEFT JOIN (SELECT * FROM keyword_matches WHERE rule_set = 'draft' AND place = 1) AS draft
    USING (narration)
WHERE new_category != old_category
