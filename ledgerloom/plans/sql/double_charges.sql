SELECT account_id, date, merchant, -amount AS spend, count(DISTINCT ref_no) AS charges,
    min(line_id) AS first_line_id, (spend * (charges - 1))::DECIMAL(28, 2) AS extra_spend
FROM dedupe_transactions JOIN narrations USING (narration)
WHERE amount < 0 AND merchant NOT IN ('Other', '') AND ref_no != ''
GROUP BY account_id, date, merchant, amount
HAVING charges > 1
