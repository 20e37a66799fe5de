SELECT rule_id, category, keyword, count(place) AS matches, count(*) FILTER (place = 1) AS wins,
    CASE WHEN matches = 0 THEN 'unused' WHEN wins = 0 THEN 'shadowed' ELSE 'active' END AS status
FROM category_rules
LEFT JOIN (SELECT rule_id, place FROM tidy_transactions JOIN keyword_matches USING (narration))
    USING (rule_id)
WHERE rule_set = 'live'
GROUP BY rule_id, category, keyword
