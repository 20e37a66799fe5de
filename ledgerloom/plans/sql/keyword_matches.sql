-- Each narration with every shared rule that it matches; place 1 is its rule set's winner.
SELECT narration, rule_set, rule_id, category,
    row_number() OVER (PARTITION BY narration, rule_set ORDER BY priority, rule_id) AS place
FROM narrations
JOIN (
    SELECT *, upper(replace(keyword, 'ß', 'SS')) AS piece
    FROM category_rules WHERE keyword != '' AND rule_set IN ('live', 'draft')
) ON contains(shouted, piece)
