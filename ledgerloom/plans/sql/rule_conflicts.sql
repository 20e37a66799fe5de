SELECT ledger.category AS winner, matched.category AS loser, count(DISTINCT line_id) AS transactions,
    count(DISTINCT account_id) AS account_count, min(line_id) AS first_line_id
FROM build_ledger AS ledger JOIN keyword_matches AS matched USING (narration)
WHERE rule_set = 'live' AND ledger.category != matched.category
GROUP BY ALL
