WITH RECURSIVE passes(line_id, category, spend, pass, z_score) AS (
    SELECT line_id, category, spend, 0, 0::DOUBLE FROM spend_transactions
    UNION ALL
    SELECT line_id, category, spend, pass + 1, if(min(spend) OVER rest = max(spend) OVER rest, 0,
        (spend - avg(spend) OVER rest) / stddev_samp(spend) OVER rest)
    FROM passes
    WHERE pass < 5 AND abs(z_score) <= 3 + 1e-9
    WINDOW rest AS (PARTITION BY category)
)
SELECT line_id, category, spend, pass AS removed_in_round, z_score
FROM passes
WHERE abs(z_score) > 3 + 1e-9
