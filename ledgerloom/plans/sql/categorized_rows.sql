-- The dated rows of every origin with their merchant, rail and category by the live rules.
SELECT cleaned.*, shouted, merchant, rail, rule_id, coalesce(category, 'Uncategorized') AS category
FROM cleaned_rows AS cleaned
JOIN narrations USING (narration)
LEFT JOIN (SELECT * FROM keyword_matches WHERE rule_set = 'live' AND place = 1) USING (narration)
WHERE date IS NOT NULL
