SELECT line_id, found.account_id, coalesce(own.category, found.category) AS category,
    CASE WHEN account_rule_id IS NOT NULL THEN 'account' WHEN rule_id IS NOT NULL THEN 'live'
        ELSE 'none' END AS source,
    account_rule_id
FROM categorized_rows AS found
LEFT JOIN account_rules AS own ON own.account_id = found.account_id
    AND keyword != '' AND contains(shouted, upper(replace(keyword, 'ß', 'SS')))
WHERE origin = 'line'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY priority, account_rule_id) = 1
