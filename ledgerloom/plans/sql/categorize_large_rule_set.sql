SELECT line_id, coalesce(best.category, 'Uncategorized') AS category, best.rule_id AS rule_id
FROM tidy_transactions
LEFT JOIN (
    SELECT narration, min({'priority': priority, 'rule_id': rule_id, 'category': category}) AS best
    FROM narrations
    JOIN (
        SELECT *, upper(replace(keyword, 'ß', 'SS')) AS piece
        FROM category_rules WHERE keyword != '' AND rule_set = 'extended'
    ) ON contains(shouted, piece)
    GROUP BY narration
) USING (narration)
