WITH checked AS (SELECT * FROM apply_category_corrections WHERE label IS NOT NULL)
SELECT name AS category,
    (SELECT count(*) FROM checked WHERE label = name) AS labeled,
    (SELECT count(*) FROM checked WHERE rule_category = name) AS predicted,
    (SELECT count(*) FROM checked WHERE label = name AND NOT corrected) AS correct,
    (SELECT avg((NOT corrected)::INT) FROM checked WHERE rule_category = name) AS category_precision,
    (SELECT avg((NOT corrected)::INT) FROM checked WHERE label = name) AS category_recall,
    (SELECT avg((NOT corrected)::INT) FROM checked) AS overall_accuracy
FROM (SELECT DISTINCT unnest([label, rule_category]) AS name FROM checked)
